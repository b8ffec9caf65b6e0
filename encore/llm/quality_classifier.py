"""Quality scores from positive-unlabelled learning.

A small network over surface features learns from trusted good documents and
unlabelled web text.  Treating unlabelled text as bad would count its good part
as errors; that part is subtracted with the class prior instead, and the risk
of the bad class is kept from falling below zero, which would be overfitting.
The prior is estimated from the training labels as the share of good ones.

Both samples have a fixed largest size, so the driver fits on bounded data.
Which documents are taken depends on a hash of their ids only, so rows without an
id are not learned from.  All texts are scored whole.  A null text is scored as an empty one.  Without any trusted
document every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.language_id import fold
from encore.llm.profiles import FEATURES, profile
from encore.llm.words import text_chunks
from encore.llm.storage import batch_rows
from encore.sources.tables import read_table

#: Largest number of trusted and of unlabelled documents to learn from.
SAMPLE_DOCUMENTS = 12_000
HIDDEN, STEPS, BATCH, RATE, DECAY = 24, 2500, 1024, 0.01, 3e-5
#: Documents with a lower score are rejected.
ACCEPTED_SCORE = 0.3


class QualityModel(NamedTuple):
    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability that each document is good."""
        w1, b1, w2, b2 = self.layers
        hidden = np.tanh((features - self.mean) / self.spread @ w1 + b1)
        return 1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -30, 30)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 7) -> QualityModel:
    """Minimise the non-negative unbiased risk by mini-batch gradient steps."""
    rng = np.random.default_rng(seed)
    mean, spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    good, unlabelled = (good - mean) / spread, (unlabelled - mean) / spread
    layers = [rng.normal(0, FEATURES**-0.5, (FEATURES, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    first, second, average = ([np.zeros_like(x) for x in layers] for _ in range(3))
    for step in range(1, STEPS + 1):
        x = np.concatenate((good[rng.integers(len(good), size=BATCH)], unlabelled[rng.integers(len(unlabelled), size=BATCH)]))
        hidden = np.tanh(x @ layers[0] + layers[1])
        output = hidden @ layers[2] + layers[3]
        p = 1 / (1 + np.exp(-np.clip(output, -30, 30)))
        # Logistic losses: -log(1 - p) for the bad class has slope p, -log(p) has p - 1.
        as_bad = np.logaddexp(0, output)
        bad_risk = as_bad[BATCH:].mean() - prior * as_bad[:BATCH].mean()
        slope = np.concatenate((-prior * p[:BATCH], p[BATCH:])) / BATCH
        if bad_risk < 0:  # overfitted: the risk of the bad class counts as zero
            slope[:] = 0
        slope[:BATCH] += prior * (p[:BATCH] - 1) / BATCH
        back = np.outer(slope, layers[2]) * (1 - hidden**2)
        gradients = [x.T @ back + DECAY * layers[0], back.sum(axis=0), hidden.T @ slope + DECAY * layers[2], np.array([slope.sum()])]
        rate = RATE * min(1, 2 * (1 - step / STEPS) + 0.02)
        for i, g in enumerate(gradients):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            layers[i] = layers[i] - rate * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
            if step > STEPS // 2:
                average[i] += layers[i] / (STEPS - STEPS // 2)
    return QualityModel(mean, spread, average)


def features(documents: DataFrame) -> DataFrame:
    """(doc_id, features) of each text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_chunks(batch.column(1)):
                values = profile(data, offsets)
                listed = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), FEATURES).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, end - begin), listed], ["doc_id", "features"])

    return documents.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(compute, "doc_id long, features array<float>")


def _sample(documents: DataFrame, count: int) -> np.ndarray:
    """Features of about SAMPLE_DOCUMENTS of ``count`` documents at most."""
    share = min(1.0, SAMPLE_DOCUMENTS / max(count, 1))
    chosen = documents.where(F.col("doc_id").isNotNull() & (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))).select("doc_id", "text")
    table = features(chosen).select("features").toArrow()
    return table.column(0).combine_chunks().flatten().to_numpy().reshape(-1, FEATURES).astype(np.float64)


def train(documents: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Learn from (doc_id, text) and trusted (doc_id, quality) rows."""
    labels = labels.select("doc_id", "quality").where("doc_id is not null and quality is not null")
    count, good = labels.agg(F.count("*"), F.sum(F.expr("cast(quality = 1 as int)"))).first()
    total = documents.where("doc_id is not null").count()
    if not good or not total:
        return None
    trusted = labels.where("quality = 1").select("doc_id").distinct()
    share = min(1.0, SAMPLE_DOCUMENTS / good)
    trusted = trusted.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    positive = _sample(documents.join(F.broadcast(trusted), "doc_id", "left_semi"), 0)
    unlabelled = _sample(documents, total)
    if not len(positive) or not len(unlabelled):
        return None
    return fit(positive, unlabelled, min(good / count, 0.98))


def score_documents(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """(doc_id, text, score) followed by the other input columns."""
    batch_rows(documents.sparkSession)
    others = [c for c in documents.columns if c not in ("doc_id", "text", "score")]
    rows = documents.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("others"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [np.zeros(0)]
            for begin, end, data, offsets in text_chunks(batch.column(1)):
                found.append(model.scores(profile(data, offsets)) if model else np.full(end - begin, 0.5))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(found))], [*batch.schema.names, "score"])

    result = rows.mapInArrow(score, rows.withColumn("score", F.lit(0.0)).schema)
    return result.select("doc_id", "text", "score", *(F.col("others")[c].alias(c) for c in others))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the documents table, learned from four of five folds."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    model = train(documents, read_table(spark, folder, "labels").where(~held_out))
    scored = score_documents(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))
