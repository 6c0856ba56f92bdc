"""Small document tables for the tests; all texts are made up."""

import random

DOCS = "doc_id bigint, text string"


def sentence(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def table(spark, rows, schema=DOCS):
    return spark.createDataFrame(rows, schema)


def write(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")
