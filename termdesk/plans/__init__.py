"""Reports as logical plans: functions from DataFrames to a DataFrame.

Nothing here triggers a Spark action. Each function only composes a plan that
Catalyst optimises and runs when the caller writes or collects the result.
"""
