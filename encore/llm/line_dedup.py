"""Reversible line dedup: exact reference counts behind sharded cuckoo filters.

A line's key is the line without ``\\x20\\x09-\\x0D`` at both ends and with A-Z
lower-cased.  The reference table holds one row per (key, document), so
documents can be added and deleted at any time and the counts stay exact.
Keys that enough documents hold are *common*; each keeps its lines in one
document only, the one with the largest id.

Common keys are also kept as fingerprints in cuckoo filters, one per shard of
the key space.  The filters let every document task pass over the lines that
can't be common before anything is shuffled; what they let through is decided
by the exact table, so false positives change nothing.  A cuckoo filter
supports deletion, so a key that falls below the threshold is taken out of its
shard without a rebuild.

Rows without a document id hold no references and keep all lines.  Rows that
repeat an id count as one document.  A null text is one empty line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.storage import batch_rows, stored
from encore.sources.tables import read_table

MIN_CODE_POINTS = 40
MIN_DOCUMENTS = 5
#: Common keys per filter shard; the number of shards follows the data.
KEYS_PER_SHARD = 50_000
#: Filters above this total size aren't broadcast; the exact join then runs without them.
FILTER_BROADCAST_BYTES = 64 << 20

STRIPPED = "\x20\x09\x0a\x0b\x0c\x0d"
SLOTS = 4
MAX_KICKS = 500


class CuckooFilter:
    """Set of 64-bit keys as 16-bit fingerprints; supports removal.

    Each key has two buckets of four slots; either can be found from the other
    and the fingerprint.  ``insert`` returns False when the filter is full.
    """

    def __init__(self, capacity: int = 0, table: np.ndarray | None = None):
        if table is None:
            buckets = 1 << max(1, int(np.ceil(np.log2(max(1, capacity) / (SLOTS * 0.84)))))
            table = np.zeros((buckets, SLOTS), dtype=np.uint16)
        self.table = table

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(table=np.frombuffer(data, dtype=np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = np.asarray(keys, dtype=np.uint64)
        prints = (keys >> np.uint64(48)).astype(np.uint16)
        prints[prints == 0] = 1
        first = keys & np.uint64(len(self.table) - 1)
        return prints, first, self._other(first, prints)

    def _other(self, bucket, prints):
        spread = np.asarray(prints, dtype=np.uint64) * np.uint64(0x5BD1E995)
        return (np.asarray(bucket, dtype=np.uint64) ^ spread) & np.uint64(len(self.table) - 1)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(keys)
        found = (self.table[first] == prints[:, None]).any(axis=1)
        return found | (self.table[second] == prints[:, None]).any(axis=1)

    def insert(self, key: int) -> bool:
        prints, first, second = self._places(np.array([key], dtype=np.uint64))
        mark, bucket = int(prints[0]), int(first[0])
        for place in (bucket, int(second[0])):
            free = np.flatnonzero(self.table[place] == 0)
            if len(free):
                self.table[place, free[0]] = mark
                return True
        moved = []
        for kick in range(MAX_KICKS):
            slot = (mark + kick) % SLOTS
            moved.append((bucket, slot, int(self.table[bucket, slot])))
            mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
            bucket = int(self._other(bucket, mark))
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        for place, slot, old in reversed(moved):  # full: leave it as it was
            self.table[place, slot] = old
        return False

    def remove(self, key: int) -> bool:
        """Take out one copy of a key that was inserted before."""
        prints, first, second = self._places(np.array([key], dtype=np.uint64))
        for place in (int(first[0]), int(second[0])):
            at = np.flatnonzero(self.table[place] == prints[0])
            if len(at):
                self.table[place, at[0]] = 0
                return True
        return False

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter of the keys, grown until they fit."""
        capacity = max(8, len(keys))
        while True:
            built = cls(capacity)
            if all(built.insert(int(k)) for k in keys):
                return built
            capacity *= 2


def line_key(line: str) -> bytes | None:
    """128-bit key of a line, or None if the line is too short to count."""
    line = line.strip(STRIPPED)
    if len(line) < MIN_CODE_POINTS:
        return None
    return xxhash.xxh3_128_digest(line.encode("utf-8", "surrogatepass").lower())


REFERENCE_SCHEMA = "key_high long, key_low long, doc_id long"


def line_references(documents: DataFrame, filters=None) -> DataFrame:
    """One row per document row and distinct key: (key_high, key_low, doc_id).

    With ``filters`` (a broadcast list of filter shards) only keys that pass
    their shard's filter are returned.
    """

    def references(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = [CuckooFilter.from_bytes(x) for x in filters.value] if filters else None
        for batch in batches:
            keys, ids = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = {k for k in map(line_key, (text.as_py() or "").split("\n")) if k}
                keys += own
                ids += [doc_id] * len(own)
            halves = np.frombuffer(b"".join(keys), dtype=np.int64).reshape(-1, 2)
            ids = np.array(ids, dtype=np.int64)
            if shards:
                low, shard = np.ascontiguousarray(halves[:, 1]).view(np.uint64), shard_of(halves[:, 0], len(shards))
                passed = np.zeros(len(low), dtype=bool)
                for s in np.unique(shard):
                    at = shard == s
                    passed[at] = shards[s].contains(low[at])
                halves, ids = halves[passed], ids[passed]
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(ids)], ["key_high", "key_low", "doc_id"]
            )

    named = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    return named.mapInArrow(references, REFERENCE_SCHEMA)


def shard_of(key_high: np.ndarray, shards: int) -> np.ndarray:
    """The filter shard of each key; ``build_filters`` uses the same rule in SQL."""
    return key_high % shards


def add_documents(references: DataFrame, documents: DataFrame) -> DataFrame:
    """The reference table with the documents' lines added."""
    return references.unionByName(line_references(documents)).distinct()


def delete_documents(references: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """The reference table without the given documents."""
    return references.join(doc_ids.select(F.col("doc_id").cast("long").alias("doc_id")).distinct(), "doc_id", "left_anti").select(
        "key_high", "key_low", "doc_id"
    )


def common_keys(references: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Keys held by enough documents: (key_high, key_low, n_documents, keeper).

    References are counted once per document; both steps combine in each task
    before they shuffle, so a line that very many documents hold is no hot key.
    """
    once = references.distinct()
    counts = once.groupBy("key_high", "key_low").agg(F.count("*").alias("n_documents"), F.max("doc_id").alias("keeper"))
    return counts.where(F.col("n_documents") >= min_documents)


def build_filters(common: DataFrame, shards: int) -> DataFrame:
    """One cuckoo filter per shard of the common keys: (shard, filter)."""

    def build(keys):
        import pandas as pd

        low = np.sort(keys["key_low"].to_numpy().view(np.uint64))
        return pd.DataFrame({"shard": [int(keys["shard"].iloc[0])], "filter": [CuckooFilter.of(low).to_bytes()]})

    sharded = common.select("key_low", F.pmod("key_high", F.lit(shards)).cast("int").alias("shard"))
    return sharded.groupBy("shard").applyInPandas(build, "shard int, filter binary")


def update_filter(data: bytes, became_common: np.ndarray, no_longer_common: np.ndarray) -> bytes:
    """A shard's filter after keys crossed the threshold in either direction."""
    shard = CuckooFilter.from_bytes(data)
    for key in no_longer_common:
        shard.remove(int(key))
    for key in became_common:
        if not shard.insert(int(key)):
            raise OverflowError("the filter shard is full; rebuild it from the reference table")
    return shard.to_bytes()


def dedup_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Each document row with its common lines dropped.

    Returns doc_id, kept_text, n_lines and n_dropped, followed by the other
    input columns except text.
    """
    spark = documents.sparkSession
    batch_rows(spark)
    common = stored(common_keys(line_references(documents), min_documents), "common-lines")
    n_common = common.count()
    shards = -(-n_common // KEYS_PER_SHARD)
    filters = None
    # A slot takes two bytes, and a filter is at least a fifth full.
    if n_common and n_common * 10 <= FILTER_BROADCAST_BYTES:
        by_shard = {r["shard"]: bytes(r["filter"]) for r in build_filters(common, shards).collect()}
        empty = CuckooFilter(1).to_bytes()
        filters = spark.sparkContext.broadcast([by_shard.get(s, empty) for s in range(shards)])
    drops = (
        line_references(documents, filters)
        .join(common, ["key_high", "key_low"])
        .where(F.col("doc_id") < F.col("keeper"))
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("key_high", "key_low")).alias("drop"))
        .withColumnRenamed("doc_id", "drop_doc_id")
    )
    others = [c for c in documents.columns if c not in ("doc_id", "text")]
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.struct(F.lit(0).alias("_"), *others).alias("others"))
    joined = rows.join(drops, F.col("doc_id") == F.col("drop_doc_id"), "left").select(
        "doc_id", "text", F.col("drop.key_high").alias("high"), F.col("drop.key_low").alias("low"), "others"
    )

    def drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, dropped = [], [], []
            for text, high, low in zip(*(batch.column(i) for i in (1, 2, 3)), strict=True):
                lines = (text.as_py() or "").split("\n")
                kept = lines
                if high.is_valid and len(high):
                    halves = np.stack([high.values.to_numpy(), low.values.to_numpy()], axis=1)
                    keys = {x.tobytes() for x in halves}
                    kept = [x for x in lines if line_key(x) not in keys]
                texts.append("\n".join(kept))
                counts.append(len(lines))
                dropped.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), batch.column(4)],
                ["doc_id", "kept_text", "n_lines", "n_dropped", "others"],
            )

    schema = rows.select("doc_id", F.col("text").alias("kept_text"), F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"), "others").schema
    result = joined.mapInArrow(drop_lines, schema)
    clashing = {"kept_text", "n_lines", "n_dropped"}
    return result.select(
        "doc_id", "kept_text", "n_lines", "n_dropped", *(F.col("others")[c].alias(c) for c in others if c not in clashing)
    )


def repeated_line_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Line dedup of the documents table, as counts and a digest of each kept text."""
    kept = dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
