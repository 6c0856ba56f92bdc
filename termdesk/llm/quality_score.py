"""A quality score from statistics of the text alone.

Each text becomes a few statistics (length, symbols, capitals, repetition, ...). Random Fourier
features turn a Gaussian kernel over them into a linear model, so ridge regression only needs
sums over the labelled rows: every partition adds up its part of the normal equations, and
Spark adds up the parts. The sums are kept by fold, which yields scores for labelled rows from
models that have not seen them; isotonic regression on those maps scores to probabilities.

Null texts count as empty and are scored like any other text. Without labels of both kinds the
score is the share of label 1 among those there are, or 0.5 without any. Rows are scored one by
one, so repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from termdesk.llm import tables
from termdesk.llm.rules import measure
from termdesk.llm.words import equal_earlier, find_words, per_text, text_slices

FOLDS = 4
N_FEATURES = 100
N_STATISTICS = 12
BINS = 1000
THRESHOLD = 0.3
ROWS_PER_SUM = 20_000


@F.arrow_udf(ArrayType(DoubleType()))
def statistics(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The statistics of each whole text."""
    for batch in texts:
        rows = [np.zeros((0, N_STATISTICS))]
        for part in text_slices(batch):
            c = measure(part).counts
            sums = np.concatenate([np.zeros((6, 1), np.int64), np.cumsum(_kinds(part.data), 1)], 1)
            kinds = (sums[:, part.offsets[1:]] - sums[:, part.offsets[:-1]]).T
            words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
            found = find_words(part, lower=True)
            earlier, _ = equal_earlier(found.hash, found.text)
            rows.append(
                np.column_stack(
                    [
                        np.log1p(c["n_words"]),
                        chars / words,
                        np.minimum(c["n_symbols"] / words, 3),
                        c["n_repeat_words"] / words,
                        np.log1p(c["n_dup_lines"]),
                        per_text(~earlier, found.text, len(part)) / words,
                        np.minimum(kinds / chars[:, None], 3),
                    ]
                )
            )
        values = np.concatenate(rows)
        yield pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * N_STATISTICS, pa.array(values.ravel()))


def _kinds(data: np.ndarray) -> np.ndarray:
    """Masks: capitals, digits, sentence marks, other marks, line ends, bytes beyond ASCII."""
    groups = (range(65, 91), range(48, 58), b".,;:", b"!?()[]{}/\\_=+@~^", b"\n", range(128, 256))
    table = np.zeros((len(groups), 256), bool)
    for row, group in zip(table, groups):
        row[list(group)] = True
    return table[:, data]


@dataclass
class ScoreModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray  # a column for each fold left out, and one for all rows
    raw: np.ndarray  # ascending raw scores and the probability at each
    probability: np.ndarray

    def fourier(self, values: np.ndarray) -> np.ndarray:
        """Cosine features whose products approximate a Gaussian kernel; a constant comes last."""
        rng = np.random.default_rng(11)
        directions = rng.normal(0, 1 / np.sqrt(N_STATISTICS), (N_STATISTICS, N_FEATURES))
        shifts = rng.uniform(0, 2 * np.pi, N_FEATURES)
        z = np.clip((values - self.mean) / self.spread, -8, 8)
        return np.column_stack([np.cos(z @ directions + shifts) * np.sqrt(2 / N_FEATURES), np.ones(len(z))])

    def score(self, values: np.ndarray) -> np.ndarray:
        raw = self.fourier(values) @ self.weights[:, -1]
        # A thousandth of the raw score orders texts within a flat part of the calibration.
        return 0.999 * np.interp(raw, self.raw, self.probability) + 0.001 * np.clip(raw, 0, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, N_STATISTICS)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest non-decreasing sequence, by pooling neighbours that are out of order."""
    pools: list[list[float]] = []
    for v, w in zip(values, weights):
        pools.append([v, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (a, wa, na), (b, wb, nb) = pools[-2:]
            pools[-2:] = [[(a * wa + b * wb) / (wa + wb), wa + wb, na + nb]]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit(labelled: DataFrame, ridge: float = 1.0) -> ScoreModel:
    """Fit on all rows of ``labelled``: ``(fold, label, statistics)``, folds 0 to FOLDS - 1."""
    x = [F.col("statistics")[i] for i in range(N_STATISTICS)]
    sizes = labelled.agg(F.count("*").alias("n"), F.avg("label").alias("share"), *(F.avg(c) for c in x), *(F.stddev_pop(c) for c in x)).first()
    n = sizes["n"]
    mean, spread = (np.array([v or 0.0 for v in sizes[2 + k * N_STATISTICS :][:N_STATISTICS]]) for k in (0, 1))
    share = 0.5 if sizes["share"] is None else float(sizes["share"])
    width = N_FEATURES + 1
    model = ScoreModel(mean, np.maximum(spread, 1e-3), np.zeros((width, FOLDS + 1)), np.array([0.0, 1.0]), np.full(2, share))
    if share in (0.0, 1.0) or not n:
        return model
    upper = np.triu_indices(width)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, targets = np.zeros((FOLDS, width, width)), np.zeros((FOLDS, width))
        for b in batches:
            z, fold, y = model.fourier(_matrix(b["statistics"])), np.asarray(b["fold"]), np.asarray(b["label"])
            for k in range(FOLDS):
                own = z[fold == k]
                grams[k] += own.T @ own
                targets[k] += own.T @ y[fold == k]
        for k in range(FOLDS):
            values = np.concatenate([grams[k][upper], targets[k]])
            yield pa.RecordBatch.from_pydict({"fold": np.full(len(values), k, np.int32), "cell": np.arange(len(values), dtype=np.int32), "value": values})

    rows = labelled.select("fold", F.col("label").cast("double").alias("label"), "statistics")
    parts = rows.repartition(-(-n // ROWS_PER_SUM)).mapInArrow(sums, "fold int, cell int, value double")
    total = np.zeros((FOLDS, len(upper[0]) + width))
    for r in parts.groupBy("fold", "cell").agg(F.sum("value").alias("value")).collect():  # a fixed number of cells
        total[r["fold"], r["cell"]] = r["value"]
    for k in range(FOLDS + 1):
        used = total.sum(0) - (total[k] if k < FOLDS else 0)
        gram = np.zeros((width, width))
        gram[upper] = used[:-width]
        gram = gram + np.triu(gram, 1).T + ridge * np.diag([*np.ones(N_FEATURES), 1e-6])
        model.weights[:, k] = np.linalg.solve(gram, used[-width:])

    @F.arrow_udf(DoubleType())
    def unseen(fold: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array((model.fourier(_matrix(values)) * model.weights[:, np.asarray(fold)].T).sum(1))

    raw = F.greatest(F.lit(-0.5), F.least(F.lit(1.5), unseen("fold", "statistics")))
    bins = rows.select("label", F.round(raw * BINS).alias("bin")).groupBy("bin").agg(F.avg("label").alias("share"), F.count("*").alias("n"))
    found = sorted(bins.collect())  # at most 2 * BINS + 1 rows
    model.raw = np.array([r["bin"] / BINS for r in found])
    model.probability = isotonic(np.array([r["share"] for r in found]), np.array([float(r["n"]) for r in found]))
    return model


def score(values: Column, model: ScoreModel) -> Column:
    @F.arrow_udf(DoubleType())
    def scored(column: pa.Array) -> pa.Array:
        return pa.array(model.score(_matrix(column)))

    return scored(values)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; the fifth of the ids with remainder 0 is never learnt from."""
    part = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5
    docs = tables.read(spark, folder, "documents").select("doc_id", part.cast("int").alias("part"), statistics("text").alias("statistics"))
    docs = tables.stored(docs, "text-statistics")
    labels = tables.read(spark, folder, "labels").where(F.col("quality").isNotNull())
    labelled = docs.where("part <> 0").join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    model = fit(labelled.select((F.col("part") - 1).alias("fold"), "label", "statistics"))
    scored = docs.select("doc_id", (F.col("part") == 0).alias("held_out"), score(F.col("statistics"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
