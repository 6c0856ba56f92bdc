"""A model of SLA breach risk from what is known when a ticket is raised.

Examples are closed tickets with both times; the label is whether the rounded hours
exceed the bank id's SLA. Features use only the bank id (and its SLA), the reported
fault text, and the creation time (hour of day, day of week, days since the start of
the data), never later comments or the resolution. Hour of day and weekday are
one-hot encoded, since breach rates jump between day and night rather than rising
steadily. A logistic regression is trained with Spark ML (a few dozen distributed
passes) on tickets created before a split date and scores those created on or after
it, so the quality measured on the scored tickets is held out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termdesk.functions import elapsed_hours
from termdesk.functions.metrics import ntz
from termdesk.plans.common import closed, created, resolved, with_bank

DEFAULT_SPLIT = dt.datetime(2017, 1, 1)
ORIGIN = dt.date(2016, 6, 1)
NUMERIC = ["sla", "day_index"]
CATEGORICAL = ["bank_id", "fault", "hour", "weekday"]


def breach_examples(so: DataFrame, bank: DataFrame) -> DataFrame:
    """Closed tickets with both times, their raise-time features and the breach label."""
    kept = with_bank(closed(so).where(created().isNotNull() & resolved().isNotNull()), bank, "sla_time")
    fault = F.upper(F.trim(F.col("call_center_comments")))
    return kept.select(
        "service_order_id",
        "service_order_creation_time",
        (elapsed_hours(created(), resolved()) > F.col("sla_time")).alias("breach"),
        F.col("bank_id"),
        F.coalesce(F.when(fault != F.lit(""), fault), F.lit("UNKNOWN")).alias("fault"),
        F.col("sla_time").cast("double").alias("sla"),
        F.hour(created()).cast("string").alias("hour"),
        F.dayofweek(created()).cast("string").alias("weekday"),
        F.datediff(created().cast("date"), F.lit(ORIGIN.isoformat()).cast("date")).cast("double").alias("day_index"),
    ).withColumn("label", F.col("breach").cast("double"))


def breach_pipeline() -> Pipeline:
    indexed = [f"{c}_ix" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=NUMERIC + encoded, outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.001),
        ]
    )


def train_breach_model(examples: DataFrame) -> PipelineModel:
    return breach_pipeline().fit(examples)


def score_breach_risk(model: PipelineModel, examples: DataFrame) -> DataFrame:
    return model.transform(examples).select(
        "service_order_id",
        vector_to_array(F.col("probability"))[1].alias("breach_probability"),
        "breach",
    )


def breach_risk_model(so: DataFrame, bank: DataFrame, split: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """Train on tickets created before ``split``; score those created on or after it."""
    examples = breach_examples(so, bank)
    train = examples.where(created() < ntz(split))
    scored = examples.where(created() >= ntz(split))
    return score_breach_risk(train_breach_model(train), scored)
