"""Language identification: naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts per language, each task in
arrays of fixed size, so the driver gets at most one row per language and
bucket.  The log-probability matrix is broadcast, and a batch of texts is
scored as a sparse matrix of n-gram buckets times that matrix.

A text that is null or has no letter is ``und`` with score 0, and so is every
text if there is nothing to learn from.  Otherwise the score is the posterior
probability of the predicted language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.storage import batch_rows
from encore.sources.tables import read_table

UNKNOWN = "und"
ORDERS = (2, 3, 4)
BUCKETS = 1 << 16
SMOOTHING = 0.5
#: N-grams of a text overlap and repeat; together they count as this many at most.
INDEPENDENT_GRAMS = 60
#: Characters scored at once; longer texts are scored in parts.
CHUNK_CHARACTERS = 1 << 18


class LanguageModel(NamedTuple):
    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray  # one row of bucket log-probabilities per language


def _buckets(text: str) -> np.ndarray:
    """Buckets of all character n-grams of a lower-case text, spaces at its ends."""
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    value, parts = points, []
    for order in range(2, max(ORDERS) + 1):
        value = value[:-1] * np.uint32(0x01000193) ^ points[order - 1 :]
        if order in ORDERS:
            parts.append((value * np.uint32(0x9E3779B1)) >> np.uint32(32 - 16))
    return np.concatenate(parts)


def _parts(text: str) -> Iterator[str]:
    """The text in parts of bounded length; n-grams across a cut are counted in the later part."""
    text = text.lower()
    for at in range(0, max(len(text), 1), CHUNK_CHARACTERS):
        yield text[max(at - max(ORDERS) + 1, 0) : at + CHUNK_CHARACTERS]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts per language; bucket -1 counts the texts."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, language in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            own = counts.setdefault(language, np.zeros(BUCKETS + 1, dtype=np.int64))
            for part in _parts(text.as_py()):
                np.add.at(own, _buckets(part), 1)
            own[BUCKETS] += 1
    for language, own in counts.items():
        held = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(held)), pa.array(np.where(held == BUCKETS, -1, held)), pa.array(own[held])], ["lang", "bucket", "n"]
        )


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from the (text, lang) rows that have both."""
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = rows.mapInArrow(_count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    grams = np.full((len(languages), BUCKETS), SMOOTHING)
    texts = np.zeros(len(languages))
    for i, language in enumerate(languages):
        own = counts[counts["lang"] == language]
        texts[i] = own["n"][own["bucket"] == -1].sum()
        own = own[own["bucket"] >= 0]
        grams[i, own["bucket"].to_numpy()] += own["n"].to_numpy()
    weights = np.log(grams / grams.sum(axis=1, keepdims=True)) if languages else grams
    return LanguageModel(languages, np.log(texts / max(texts.sum(), 1)) if languages else texts, weights.astype(np.float32))


def _score(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """Log posterior, up to a constant, of each text and language."""
    totals, grams = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    owners, buckets, held = [], [], 0

    def add():
        starts = np.cumsum([0, *map(len, buckets)])[:-1]
        row = np.concatenate(buckets)
        np.add.at(grams, owners, [len(b) for b in buckets])
        for i in range(len(model.languages)):
            np.add.at(totals[:, i], owners, np.add.reduceat(model.weights[i][row], starts, dtype=np.float64))

    for i, text in enumerate(texts):
        for part in _parts(text):
            owners.append(i)
            buckets.append(_buckets(part))
            held += len(buckets[-1])
            if held > CHUNK_CHARACTERS:
                add()
                owners, buckets, held = [], [], 0
    if buckets:
        add()
    return model.priors + totals * np.minimum(1, INDEPENDENT_GRAMS / grams)[:, None]


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predicted language of each text: (doc_id, lang_pred, score)."""
    batch_rows(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            known = [bool(model.languages) and any(map(str.isalpha, t)) for t in texts]
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            at = np.flatnonzero(known)
            if len(at):
                logs = _score(model, [texts[i] for i in at])
                odds = np.exp(logs - logs.max(axis=1, keepdims=True))
                scores[at] = 1 / odds.sum(axis=1)
                for i, best in zip(at, logs.argmax(axis=1), strict=True):
                    names[i] = model.languages[best]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return documents.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def fold(doc_id: str, folds: int):
    """A document's fold, from the checksum of its id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the documents table, learned from three of four folds."""
    documents = read_table(spark, folder, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    found = identify(documents, train(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
