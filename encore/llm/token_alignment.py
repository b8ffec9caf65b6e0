"""Alignment of two tokenizers over the same texts.

Which bytes a token covers is a row of a sparse 0/1 matrix, one for each
tokenizer, kept in compressed rows.  The product of one matrix with the other's
transpose links the tokens of the two: over all covered bytes it gives tokens
that overlap, over last bytes tokens that end together, and over groups (the
stretches between offsets where both end a token) tokens that share a group.

Counts of linked id pairs are added up over the corpus.  A pair that makes up at
least one in ``FREQUENT`` of all links is looked up in a table sent to every task; there
can't be more than ``FREQUENT`` of them, whatever the corpus.  The others are joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import packing, piece_codec
from encore.llm.storage import batch_rows, stored
from encore.sources.tables import read_table

FREQUENT = 1 << 20
#: Characters of text that are aligned at once; a longer text is handled on its own.
CHUNK_CHARACTERS = 1 << 20
#: Links counted in one go before a task passes its sums on.
COUNTED_AT_ONCE = 1 << 23


class Incidence(NamedTuple):
    """A sparse 0/1 matrix: row i has its ones at ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def transposed(self) -> Incidence:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        counts = np.bincount(self.columns, minlength=self.width)
        in_order = bool((self.columns[1:] >= self.columns[:-1]).all())
        return Incidence(np.concatenate(([0], np.cumsum(counts))), rows if in_order else rows[np.argsort(self.columns, kind="stable")], len(self.starts) - 1)


def product_links(left: Incidence, right: Incidence) -> tuple[np.ndarray, np.ndarray]:
    """Nonzero entries (row, column) of ``left`` times ``right``, in order.

    Gustavson's way: each row of the result gathers the rows of ``right`` that the
    ones of that row of ``left`` select, and merges what is equal.
    """
    rows = np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts))
    sizes = np.diff(right.starts)[left.columns]
    ends = np.cumsum(sizes)
    gathered = right.columns[np.repeat(right.starts[left.columns] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
    entries = np.repeat(rows, sizes) * right.width + gathered
    if (entries[1:] < entries[:-1]).any():
        entries.sort()
    entries = entries[np.concatenate((np.ones(min(1, len(entries)), dtype=bool), entries[1:] != entries[:-1]))]
    return entries // right.width, entries % right.width


def covered(ends: np.ndarray) -> Incidence:
    """Tokens by the bytes they cover, for tokens that follow each other without gaps."""
    size = int(ends[-1]) if len(ends) else 0
    return Incidence(np.concatenate(([0], ends)), np.arange(size), size)


def ending(ends: np.ndarray) -> Incidence:
    """Tokens by their last byte."""
    return Incidence(np.arange(len(ends) + 1), ends - 1, int(ends[-1]) if len(ends) else 0)


def grouped(ends: np.ndarray, cuts: np.ndarray) -> Incidence:
    """Tokens by their group; ``cuts`` holds the offsets where the groups end."""
    return Incidence(np.arange(len(ends) + 1), np.searchsorted(cuts, ends), len(cuts))


def links(ends_a: np.ndarray, ends_b: np.ndarray, kind: str = "end") -> tuple[np.ndarray, np.ndarray]:
    """Linked tokens of two tokenizations of the same bytes, given where tokens end.

    ``kind`` is ``overlap`` (they share a byte), ``group`` (they share a group) or
    ``end`` (they end at the same byte).
    """
    if kind == "overlap":
        return product_links(covered(ends_a), covered(ends_b).transposed())
    together = product_links(ending(ends_a), ending(ends_b).transposed())
    if kind == "end":
        return together
    cuts = ends_a[together[0]]
    return product_links(grouped(ends_a, cuts), grouped(ends_b, cuts).transposed())


class Vocabulary:
    """The bytes that each id stands for, and the ids in decimal digits."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        width = len(str(len(tokens)))
        # Unused digits are zero bytes; one more place is left for a mark.
        self.digits = np.array([str(i).encode() for i in range(len(tokens))], dtype=f"S{width + 1}").view(np.uint8).reshape(-1, width + 1)

    def spell(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """All bytes of a run of tokens that end at ``ends``."""
        sizes = self.sizes[ids]
        return self.data[np.repeat(self.firsts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class Aligner:
    """Both tokenizers with their vocabularies, from the bytes of their files."""

    def __init__(self, byte_definition: bytes, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.bytewise = packing.tokenizer_of(byte_definition)
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        encoding, pieces = self.bytewise.encoding, self.pieces
        spelled = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace(piece_codec.SPACE_MARK, " ").encode() for i in range(len(pieces))]
        self.a, self.b = Vocabulary([encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]), Vocabulary(spelled)

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both tokenizers; none where the tokens don't spell a space and the text."""
        found = []
        ids_a = [self.bytewise.ids(" " + t, special=False).astype(np.int64) if t else np.zeros(0, np.int64) for t in texts]
        ids_b = [np.array(i, dtype=np.int64) for i in self.pieces.encode(texts, num_threads=1)]
        for text, a, b in zip(texts, ids_a, ids_b, strict=True):
            meant = np.frombuffer(b" " + text.encode(), dtype=np.uint8)
            same = bool(text) and all(np.array_equal(v.spell(i, np.cumsum(v.sizes[i])), meant) for v, i in ((self.a, a), (self.b, b)))
            found.append((a, b) if same else (a[:0], b[:0]))
        return tuple(map(list, zip(*found, strict=True)))

    def groups_text(self, ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> bytes:
        """``a1,a2|b1;a3|b2,b3``: the ids of each group, given each group's last tokens."""
        digits = np.zeros((len(ids_a) + len(ids_b), max(self.a.digits.shape[1], self.b.digits.shape[1])), dtype=np.uint8)
        sizes_a, sizes_b = (np.diff(last, prepend=-1) for last in (last_a, last_b))
        at_a = np.arange(len(ids_a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)
        at_b = np.arange(len(ids_b)) + np.repeat(last_a + 1, sizes_b)
        for vocabulary, ids, at, last, mark in ((self.a, ids_a, at_a, last_a, "|"), (self.b, ids_b, at_b, last_b, ";")):
            digits[at, : vocabulary.digits.shape[1]] = vocabulary.digits[ids]
            digits[at, -1] = ord(",")
            digits[at[last], -1] = ord(mark)
        return digits[digits != 0].tobytes()[:-1]


@lru_cache(maxsize=2)
def aligner_of(byte_definition: bytes, piece_model: bytes) -> Aligner:
    return Aligner(byte_definition, piece_model)


def _align(definitions, kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(*definitions.value)
        size_b = len(aligner.b.sizes)
        for ids, texts in text_runs(batches):
            counts, pairs, digests = [], [], []
            for a, b in zip(*aligner.encode(texts), strict=True):
                ends_a, ends_b = np.cumsum(aligner.a.sizes[a]), np.cumsum(aligner.b.sizes[b])
                last_a, last_b = links(ends_a, ends_b)
                i, j = (last_a, last_b) if kind == "end" else links(ends_a, ends_b, kind)
                counts.append((len(a), len(b), len(last_a), len(i)))
                pairs.append(a[i] * size_b + b[j])
                digests.append(hashlib.sha256(aligner.groups_text(a, b, last_a, last_b)).hexdigest() if len(a) else "")
            offsets = np.concatenate(([0], np.cumsum([len(p) for p in pairs])))
            columns = [pa.array(c, pa.int64()) for c in zip(*counts, strict=True)]
            linked = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(pairs), pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *columns, pa.array(digests), linked], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"])

    return align


def text_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """(ids, texts) of a few rows at a time; a null text is empty."""
    for batch in batches:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        start, size = 0, 0
        for row, text in enumerate(texts):
            size += len(text)
            if size > CHUNK_CHARACTERS or row == len(texts) - 1:
                yield batch.column(0).slice(start, row + 1 - start), texts[start : row + 1]
                start, size = row + 1, 0


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(pair, n), added up over many documents at a time."""

    def total() -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(waiting) if waiting else np.zeros(0, dtype=np.int64), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(n.astype(np.int64))], ["pair", "n"])

    waiting: list[np.ndarray] = []
    for batch in batches:
        waiting.append(batch.column(0).flatten().to_numpy())
        if sum(map(len, waiting)) > COUNTED_AT_ONCE:
            yield total()
            waiting = []
    yield total()


def _look_up(frequent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums over each document's frequent pairs, and the list of its other pairs."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = frequent.value
        for batch in batches:
            lists = batch.column(1)
            pairs = lists.flatten().to_numpy()
            lengths = lists.value_lengths().to_numpy()
            owner = np.repeat(np.arange(len(lengths)), lengths)
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            there = known[at] == pairs if len(known) else np.zeros(len(pairs), dtype=bool)
            sums = np.zeros(len(lengths) + 1, dtype=np.int64)
            np.add.at(sums, owner[there], counts[at[there]])
            rare = np.bincount(owner[~there], minlength=len(lengths))
            others = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(rare))), pa.int32()), pa.array(pairs[~there]))
            n_best = np.bincount(owner[there], best[at[there]], minlength=len(lengths)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_best), pa.array(sums[:-1]), others], ["row", "n_best", "count_sum", "pairs"])

    return look_up


def align_documents(documents: DataFrame, byte_path: str | None = None, piece_path: str | None = None, kind: str = "end") -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in each text.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose id
    pair is linked as often as any pair with that piece), count_sum (how often the
    pair of each link is linked in the corpus, summed over links) and groups_sha256,
    a digest of the ids of each group.  ``links`` names the kinds of links.

    A null or empty text, and one that either tokenizer doesn't spell exactly, has
    no tokens: all numbers are zero and the digest is empty.  Repeated rows count
    each time.  Columns other than doc_id and text are ignored.
    """
    spark = documents.sparkSession
    batch_rows(spark)
    paths = byte_path or packing.default_tokenizer(), piece_path or piece_codec.default_model()
    definitions = spark.sparkContext.broadcast(tuple(Path(p).read_bytes() for p in paths))
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>"
    aligned = documents.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(_align(definitions, kind), schema)
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")

    size_b = len(aligner_of(*definitions.value).b.sizes)
    counts = aligned.select("pairs").mapInArrow(_count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = stored(counts.withColumn("piece", F.col("pair") % size_b), "pair-counts")
    highest = counts.groupBy("piece").agg(F.max("n").alias("highest"))  # one row for each piece of the vocabulary
    counts = counts.join(F.broadcast(highest), "piece").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    total = aligned.agg(F.sum("n_links")).first()[0] or 0
    often = counts.where(F.col("n") * FREQUENT >= total).toPandas().sort_values("pair")
    frequent = spark.sparkContext.broadcast(tuple(often[c].to_numpy() for c in ("pair", "n", "best")))

    looked_up = stored(aligned.select("row", "pairs").mapInArrow(_look_up(frequent), "row long, n_best long, count_sum long, pairs array<long>"), "frequent-pairs")
    rare = looked_up.select("row", F.explode("pairs").alias("pair")).join(counts.where(F.col("n") * FREQUENT < total), "pair")
    rare = rare.select("row", F.col("best").cast("long").alias("n_best"), F.col("n").alias("count_sum"))
    sums = looked_up.select("row", "n_best", "count_sum").union(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(sums, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of the two default tokenizers over the documents table."""
    return align_documents(read_table(spark, folder, "documents"))
