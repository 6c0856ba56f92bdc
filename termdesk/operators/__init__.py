"""Operators Spark has no single built-in for, composed from DataFrame operations.

- ``constraints``: keys, references, row rules and type bounds as distributed checks.
- ``chains``: resolve parent pointers (supervision trees) by pointer jumping.
- ``topk``: exact top-k per group, salted so one hot group does not land in one task.
- ``latest_before``: for each event, the latest earlier event of another kind on the
  same key within a look-back, bucketed by time so a hot key is split.
- ``open_intervals``: how many intervals are open at the end of each day, from
  start and end deltas and a running sum instead of one row per open day.
"""
