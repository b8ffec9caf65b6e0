"""Quality rules with line labels from a linear-chain random field.

Fixed rules reject texts that are too short or mostly repeat themselves.  For
the others, each line is labelled content or boilerplate: a conditional random
field weighs the line's surface features and the labels of its neighbours, and
Viterbi decoding finds the best sequence.  A text is kept if content lines hold
enough of its words.

The field is trained on lines of rated documents.  Lines of good documents are
content.  Lines of bad ones start as boilerplate; those that the field itself
takes for content are relabelled before it is trained again.  The sample has a
fixed largest size.  Without rated documents every line is content.

A null text has no words.  Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.profiles import FEATURES, SYMBOLS, count_in, profile
from encore.llm.words import Words, find_words, mix, span_hashes, text_chunks, window_hashes
from encore.llm.storage import batch_rows
from encore.sources.tables import read_table

MIN_WORDS = 10
REPEAT_WINDOW, MAX_REPEAT_PERCENT = 5, 20
MIN_CONTENT_SHARE = 0.5
#: Largest number of rated documents to learn from, and of lines in one training sequence.
SAMPLE_DOCUMENTS, SEQUENCE_LINES = 2000, 32
STEPS, RATE, DECAY = 80, 0.15, 1e-3
CONTENT = 1

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(SYMBOLS)] = True


class LineField(NamedTuple):
    """Weights of the field; scores are those of content against boilerplate."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    moves: np.ndarray  # score of each label after each label

    def evidence(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.spread @ self.weights[:-1] + self.weights[-1]


def split_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges of all lines, and the first line of each text.

    A text has one more line than line breaks; a line includes its break.
    """
    breaks = np.flatnonzero(data == 10) + 1
    edges = np.sort(np.concatenate((offsets, breaks)))
    return edges, np.searchsorted(breaks, offsets, side="right") + np.arange(len(offsets))


def viterbi(evidence: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best label sequence for the evidence of consecutive lines."""
    (stay0, to1), (to0, stay1) = moves.tolist()
    score0, score1 = 0.0, 0.0
    came: list[tuple[int, int]] = []
    for i, e in enumerate(evidence.tolist()):
        if i:
            from0 = score1 + to0 > score0 + stay0
            from1 = score1 + stay1 >= score0 + to1
            came.append((int(from0), int(from1)))
            score0, score1 = (score1 + to0 if from0 else score0 + stay0), (score1 + stay1 if from1 else score0 + to1)
        score1 += e
    labels = [int(score1 >= score0)]
    for step in reversed(came):
        labels.append(step[labels[-1]])
    return np.array(labels[::-1])


def _slopes(evidence: np.ndarray, labels: np.ndarray, mask: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the negative log-likelihood for evidence and moves.

    Sequences are rows, padded where ``mask`` is 0; the forward and backward
    sums run over all sequences at once.
    """
    rows, length = evidence.shape
    node = np.stack((np.zeros_like(evidence), evidence), axis=2)
    ahead, behind = np.zeros((rows, length, 2)), np.zeros((rows, length, 2))
    ahead[:, 0] = node[:, 0]
    for t in range(1, length):
        step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1) + node[:, t]
        ahead[:, t] = np.where(mask[:, t, None], step, ahead[:, t - 1])
    for t in range(length - 2, -1, -1):
        step = np.logaddexp.reduce(moves + (node[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
        behind[:, t] = np.where(mask[:, t + 1, None], step, 0)
    total = np.logaddexp.reduce(ahead[:, -1], axis=1)
    content = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None])
    pair = ahead[:, :-1, :, None] + moves + (node[:, 1:] + behind[:, 1:])[:, :, None, :] - total[:, None, None, None]
    pair = np.exp(np.minimum(pair, 0)) * mask[:, 1:, None, None]
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[:, :-1], labels[:, 1:]), mask[:, 1:])
    return (content - labels) * mask, pair.sum(axis=(0, 1)) - seen


def fit(features: list[np.ndarray], good: list[bool]) -> LineField:
    """Train on the lines of each document and whether it is good."""
    sequences = [(f[i : i + SEQUENCE_LINES], g) for f, g in zip(features, good, strict=True) for i in range(0, len(f), SEQUENCE_LINES)]
    every = np.concatenate(features)
    mean, spread = every.mean(axis=0), every.std(axis=0) + 1e-2
    length = max(len(f) for f, _ in sequences)
    x, mask = np.zeros((len(sequences), length, FEATURES + 1)), np.zeros((len(sequences), length))
    labels = np.zeros(mask.shape, dtype=np.int64)
    for i, (f, g) in enumerate(sequences):
        x[i, : len(f), :-1], x[i, : len(f), -1], mask[i, : len(f)], labels[i, : len(f)] = (f - mean) / spread, 1, 1, g
    bad = ~np.array([g for _, g in sequences])
    weights, moves = np.zeros(FEATURES + 1), np.zeros((2, 2))
    for _ in range(2):
        state = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(moves), np.zeros_like(moves)]
        for step in range(1, STEPS + 1):
            node, pair = _slopes(x @ weights, labels, mask, moves)
            slopes = (np.einsum("st,stf->f", node, x) / mask.sum() + DECAY * weights, pair / mask.sum() + DECAY * moves)
            updates = []
            for i, g in enumerate(slopes):
                state[2 * i] = 0.9 * state[2 * i] + 0.1 * g
                state[2 * i + 1] = 0.99 * state[2 * i + 1] + 0.01 * g * g
                updates.append(RATE * state[2 * i] / (1 - 0.9**step) / (np.sqrt(state[2 * i + 1] / (1 - 0.99**step)) + 1e-8))
            weights, moves = weights - updates[0], moves - updates[1]
        labels[bad] = (x[bad] @ weights > 0) & (mask[bad] > 0)
    return LineField(mean, spread, weights, moves)


def train(documents: DataFrame, ratings: DataFrame) -> LineField | None:
    """Learn from (doc_id, text) and (doc_id, quality), quality being 0 or 1."""
    ratings = ratings.select("doc_id", "quality").where("doc_id is not null and quality in (0, 1)")
    share = min(1.0, SAMPLE_DOCUMENTS / max(ratings.count(), 1))
    chosen = ratings.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_chunks(batch.column(1)):
                edges, first = split_lines(data, offsets)
                values = profile(data, edges)
                own = [values[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, end - begin), pa.array(own, pa.binary())], ["quality", "lines"])

    joined = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("quality").cast("int").alias("quality"), "text")
    rows = joined.mapInArrow(lines, "quality int, lines binary").orderBy(F.xxhash64("lines")).toPandas()
    if not len(rows) or rows["quality"].nunique() < 2:
        return None
    return fit([np.frombuffer(x, dtype=np.float32).reshape(-1, FEATURES) for x in rows["lines"]], [bool(q) for q in rows["quality"]])


def _first_of_equals(keys: np.ndarray) -> np.ndarray:
    """For each key the index of its first occurrence."""
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    first = np.empty(len(keys), dtype=np.int64)
    first[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(keys) else order
    return first


def repeat_words(words: Words, texts: np.ndarray) -> np.ndarray:
    """Words of each text in 5-word windows that the text holds twice or more.

    ``texts`` gives the first word of each text.
    """
    owner = np.repeat(np.arange(len(texts) - 1, dtype=np.uint64), np.diff(texts))
    windows = window_hashes(words.hashes, REPEAT_WINDOW)
    at = np.flatnonzero(owner[: len(windows)] == owner[REPEAT_WINDOW - 1 :]) if len(windows) else np.zeros(0, np.int64)
    keys = windows[at] ^ mix(owner[at], 6)
    times = np.bincount(_first_of_equals(keys), minlength=len(keys)) if len(keys) else keys
    repeated = at[times[_first_of_equals(keys)] > 1] if len(keys) else at
    change = np.zeros(len(owner) + 1, dtype=np.int64)
    change[repeated] += 1
    change[repeated + REPEAT_WINDOW] -= 1
    return count_in(np.cumsum(change)[:-1] > 0, texts)


_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judge_documents(documents: DataFrame, field: LineField | None) -> DataFrame:
    """Counts and verdict of each text.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept and content_share.
    """
    batch_rows(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(field)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        for batch in batches:
            for begin, end, data, offsets in text_chunks(batch.column(1)):
                edges, first = split_lines(data, offsets)
                words = find_words(data, edges)
                texts = words.first[first]
                count = np.diff(texts)
                inside = np.zeros(len(data) + 1, dtype=np.int8)
                inside[words.starts] += 1
                inside[words.ends] -= 1
                characters = (np.cumsum(inside)[:-1] > 0) & (data & 0xC0 != 0x80)
                per_line = np.diff(words.first)
                line_text = np.repeat(np.arange(len(count), dtype=np.uint64), np.diff(first))
                breaks = np.zeros(len(edges) - 1, dtype=np.int64)
                filled = edges[1:] > edges[:-1]
                breaks[filled] = data[edges[1:][filled] - 1] == 10
                lines = _first_of_equals(span_hashes(data, edges[:-1], edges[1:] - breaks) ^ mix(line_text, 5))
                again = (lines < np.arange(len(lines))) & (per_line > 0)
                repeats = repeat_words(words, texts)
                failed = (count < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * count)
                share = np.ones(len(count))
                if field is not None:
                    evidence = field.evidence(profile(data, edges, words))
                    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
                        if count[i]:
                            share[i] = per_line[a:b] @ viterbi(evidence[a:b], field.moves) / count[i]
                columns = [count, count_in(characters, offsets), count_in(_SYMBOL[data], offsets), count_in(again, first), repeats]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin), *map(pa.array, columns), pa.array(failed), pa.array(~failed & (share >= MIN_CONTENT_SHARE)), pa.array(share)],
                    ["doc_id", *_COUNTS, "base_failed", "kept", "content_share"],
                )

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS) + ", base_failed boolean, kept boolean, content_share double"
    return documents.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(judge, schema)


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of the documents table."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return judge_documents(documents, train(documents, read_table(spark, folder, "labels")))
