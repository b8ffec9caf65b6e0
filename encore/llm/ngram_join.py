"""Exact Jaccard self-join of word-shingle sets by partition signatures.

Sets of similar size are joined within a size band.  In a band, two sets with
a Jaccard similarity of at least ``percent`` differ in at most ``k`` shingles.
The shingle domain is cut into more than ``k`` partitions by hash, so the two
sets are equal in all but ``k`` of them.  What a set has in one partition is a
signature.  Histograms and parity bitmaps of the shingles, which never differ by
more than the sets do, rule out most false pairs before whole sets are compared.

Partitions that are empty, or hold a single shingle or only shingles of very common
passages, say little and would bring unrelated documents together.  All signatures
are therefore ranked by how much they say, in one order for all sets, and a set gives
only its ``k + m`` best.  Two sets that link share ``m`` of those at least: the best
of the partitions in which they are equal.  A document that shares fewer with all
others together links with nothing.  No link is lost, whatever counts as common.

Documents with equal sets are one class, joined through its smallest document.
Within the classes that share a signature, all are compared with the smallest
one first.  Only classes that are still in different components after that are
compared with each other, so a large group of near copies costs one comparison
per member, not one per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import components
from encore.llm.storage import batch_rows, stored, stored_alone
from encore.llm.words import find_words, mix, sequence_hash, text_chunks, window_hashes
from encore.sources.tables import read_table

#: Two linked sets share one signature, and one more for each so many shingles of the largest set in their band.
SHINGLES_PER_SHARED = 40
#: Common shingles are those in at least this many of about so many sampled
#: documents.  The sample decides how much work is saved, never the result.
COMMON_IN, SAMPLED_DOCUMENTS = 6, 4096
HISTOGRAM_BINS = 64
PARITY_BITS = 4
#: Bytes of a set's outline: its histogram, then its parities folded to 1024 bits.
OUTLINE_BYTES = HISTOGRAM_BINS + 128
#: Members of one signature that are compared with each other at once.
BLOCK_ROWS = 2000
#: From this many members on, a signature's rows carry their whole parity bitmaps,
#: so that the many pairs of a large family are settled where they are found.
FAMILY_ROWS = 24
#: Most document ids that are broadcast; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: Rows for each document that one pass over the signatures shuffles with their
#: outlines; more rows take more passes, so disk grows as the documents do.
PASS_ROWS = 2
#: Bands grow by this many steps of the smallest size ratio that can still match.
STEPS_PER_BAND = 3


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in row order.

    A text with fewer words than ``size`` has its whole word sequence as its
    only shingle; a text without words has none.
    """
    for _, _, data, offsets in text_chunks(texts):
        words = find_words(data, offsets, fold_case=True)
        shingles = window_hashes(words.hashes, size)
        for begin, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if end - begin >= size:
                own = np.sort(shingles[begin : end - size + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif end > begin:
                yield np.array([sequence_hash(words.hashes[begin:end], end - begin + 100)])
            else:
                yield np.zeros(0, dtype=np.uint64)


def _set_keys(size: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests = [], []
            for own in shingle_sets(batch.column(1), size):
                counts.append(len(own))
                digests.append(xxhash.xxh3_128_digest(own.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary())],
                ["doc_id", "n_shingles", "set_key"],
            )

    return keys


def band_of(count: int, percent: int) -> int:
    """Size band of a set; ``percent`` fixes the bands' growth."""
    return int(np.floor(np.log(count) / (STEPS_PER_BAND * np.log(100 / percent)) + 1e-9))


def _bands(count: int, percent: int) -> Iterator[tuple[int, int]]:
    """The bands a set is joined in, each with the size of its largest sets.

    The larger set of a pair is joined in its own band.  A smaller one also
    enters the next band if that band holds sets it could match.
    """
    own = band_of(count, percent)
    growth = (100 / percent) ** STEPS_PER_BAND
    for band in (own, own + 1):
        largest = int(np.ceil(growth ** (band + 1))) + 1
        if band == own or band_of(count * 100 // percent + 1, percent) >= band:
            yield band, largest


def most_differing(sizes: int, percent: int) -> int:
    """Shingles that only one of two linked sets has, at most, given the sum of their sizes."""
    return sizes * (100 - percent) // (100 + percent)


def signatures(own: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Signatures of one set, given the common shingles (both sorted).

    The lowest byte of each is the number that two linked sets share at least.
    """
    out = []
    telling = np.ones(len(own) + 1, dtype=np.int64)
    if len(common):
        telling[1:] = common[np.minimum(np.searchsorted(common, own), len(common) - 1)] != own
    telling[0] = 0
    telling = np.cumsum(telling)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(own, 7), dtype=np.uint64)))
    for band, largest in _bands(len(own), percent):
        shared = min(1 + largest // SHINGLES_PER_SHARED, 255)
        differing = most_differing(2 * largest, percent)
        parts = differing + differing // 2 + shared
        # Partitions are ranges of the hash space, so each is a run of the sorted set.
        cuts = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
        edges = np.concatenate(([0], np.searchsorted(own, cuts), [len(own)]))
        marks = mix(sums[edges[1:]] - sums[edges[:-1]] + mix(np.arange(parts, dtype=np.uint64), band + 11), 8)
        given = most_differing(len(own) + min(largest, len(own) * 100 // percent), percent) + shared
        best = np.lexsort((marks, telling[edges[1:]] - telling[edges[:-1]]))[-given:]
        out.append(marks[best] & np.uint64(~255 & (1 << 64) - 1) | np.uint64(shared))
    return np.concatenate(out).view(np.int64)


def _common_shingles(documents: DataFrame, n_documents: int, size: int) -> np.ndarray:
    """Shingles of very common passages, found in a sample of documents.

    Each one is in about one of 700 documents, so their number is bounded by
    that many times the mean size of a set, however large the corpus.
    """
    every = max(1, n_documents // SAMPLED_DOCUMENTS)

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in shingle_sets(batch.column(1), size):
                yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64))], ["shingle"])

    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    counts = sample.mapInArrow(shingles, "shingle long").groupBy("shingle").count()
    rows = counts.where(F.col("count") >= COMMON_IN).select("shingle").toArrow()
    return np.sort(rows.column(0).to_numpy().view(np.uint64))


def _signature_rows(size: int, percent: int, common):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks, pending = [], [], 0
            for doc_id, own in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), size), strict=True):
                if len(own) * (100 - percent) < percent:  # only an equal set can match
                    continue
                marks.append(signatures(own, percent, common.value))
                ids.append(np.full(len(marks[-1]), doc_id))
                pending += len(marks[-1])
                if pending > 200_000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(marks)), pa.array(np.concatenate(ids))], ["signature", "doc_id"])
                    ids, marks, pending = [], [], 0
            if pending:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(marks)), pa.array(np.concatenate(ids))], ["signature", "doc_id"])

    return rows


def _shared_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by signature, those whose signature has several rows.

    Runs are followed across batches, in constant memory.
    """
    names = ["signature", "doc_id"]
    held = None  # the last row seen, given out once the next one is known
    for batch in batches:
        marks, ids = (batch.column(i).to_numpy() for i in (0, 1))
        if not len(marks):
            continue
        if held:
            marks, ids = np.concatenate((held[0], marks)), np.concatenate((held[1], ids))
        begins = np.concatenate(([True], marks[1:] != marks[:-1]))
        several = ~begins
        several[:-1] |= ~begins[1:]
        if held:
            several[0] |= held[2]
        out = several[:-1]
        yield pa.RecordBatch.from_arrays([pa.array(x[:-1][out]) for x in (marks, ids)], names)
        held = marks[-1:], ids[-1:], several[-1]
    if held and held[2]:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held[:2]], names)


def _with_enough(shared: DataFrame) -> DataFrame:
    """The rows of documents that share as many signatures as a link takes."""
    marked = shared.withColumn("least", F.col("signature").bitwiseAND(F.lit(255)))
    enough = marked.groupBy("doc_id", "least").agg(F.count("*").alias("n")).where("n >= least").drop("n")
    return marked.join(enough, ["doc_id", "least"]).select("signature", "doc_id")


def _close_across(percent: int):
    """Pairs of different components that their outlines let through.

    Takes rows sorted by (signature, low, high), each such group of bounded
    size, and compares the outlines of a group's members with each other.
    """

    def compare(ids, groups, bins, odd, sizes, whole) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for i in range(len(ids) - 1):
            differing = np.abs(bins[i + 1 :] - bins[i]).sum(axis=1, dtype=np.int32)
            close = differing * (100 + percent) <= (sizes[i + 1 :] + sizes[i]) * (100 - percent)
            at = np.flatnonzero(close & (groups[i + 1 :] != groups[i])) + i + 1
            differing = np.bitwise_count(odd[at] ^ odd[i]).sum(axis=1, dtype=np.int64)
            at = at[differing * (100 + percent) <= (sizes[at] + sizes[i]) * (100 - percent)]
            if whole[i] is not None:
                limits = (sizes[at] + sizes[i]) * (100 - percent) // (100 + percent)
                at = at[[parity_difference(whole[j], whole[i]) <= most for j, most in zip(at.tolist(), limits.tolist(), strict=True)]] if len(at) else at
            other = ids[at]
            if len(other):
                yield np.minimum(other, ids[i]), np.maximum(other, ids[i])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _and_last(batches):
            parts = [x for x in (rest, batch) if x is not None and x.num_rows]
            if not parts:
                continue
            table = pa.Table.from_batches(parts).combine_chunks()
            keys = np.stack([table.column(i).to_numpy() for i in range(3)])
            edges = np.concatenate(([0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, [table.num_rows]))
            if batch is not None:  # the last group may go on in the next batch
                rest = table.slice(edges[-2]).to_batches()[0]
                edges = edges[:-1]
            ids, groups, sizes = (table.column(i).to_numpy() for i in (3, 4, 6))
            outlines = np.frombuffer(b"".join(table.column(5).to_pylist()), dtype=np.uint8).reshape(-1, OUTLINE_BYTES)
            bins, odd = outlines[:, :HISTOGRAM_BINS].astype(np.int16), np.ascontiguousarray(outlines[:, HISTOGRAM_BINS:]).view(np.uint64)
            columns = (ids, groups, bins, odd, sizes, table.column(7).to_pylist())
            found = [p for x, y in zip(edges[:-1], edges[1:], strict=True) for p in compare(*(c[x:y] for c in columns))]
            if found:
                a, b = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return pairs


def _and_last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None to say that no more will come."""
    yield from batches
    yield None


def parities(own: np.ndarray) -> bytes:
    """A bitmap of several bits per shingle: whether each bit was hit an odd number of times."""
    bits = 1 << max(6, int(PARITY_BITS * len(own) - 1).bit_length())
    odd = np.bincount(mix(own, 4) & np.uint64(bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def parity_difference(x, y) -> int:
    """Differing bits of two sets' parities: at most the number of shingles in one set only."""
    x, y = (np.frombuffer(v, dtype=np.uint64) for v in (x, y))
    while len(x) != len(y):  # the longer one folds to the size of the shorter
        x, y = sorted((x, y), key=len)
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity."""

    def compatible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y, n in zip(batch.column(2), batch.column(3), batch.column(4).to_pylist(), strict=True):
                kept.append(parity_difference(x.as_buffer(), y.as_buffer()) * (100 + percent) <= n * (100 - percent))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
                low, high = sorted((len(x), len(y)))
                linked = 100 * low >= percent * high
                if linked:
                    merged = np.sort(np.concatenate((x, y)), kind="stable")
                    common = int((merged[1:] == merged[:-1]).sum())
                    linked = 100 * common >= percent * (len(merged) - common)
                kept.append(linked)
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    sketches = sets.select("doc_id", "parities", "n")
    close = (
        pairs.join(sketches.toDF("b", "b_parities", "b_size"), "b")
        .join(sketches.toDF("a", "a_parities", "a_size"), "a")
        .select("a", "b", "a_parities", "b_parities", (F.col("a_size") + F.col("b_size")).alias("n"))
        .mapInArrow(compatible, "a long, b long")
    )
    close = stored(close, "close-pairs")
    ids = close.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    if 2 * close.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    # Whole sets are wide: only those of close pairs are shuffled.
    whole = sets.select("doc_id", "shingles").join(ids, "doc_id", "left_semi")
    left, right = whole.toDF("a", "a_shingles"), whole.toDF("b", "b_shingles")
    matched = close.join(right, "b").join(left, "a").select("a", "b", "a_shingles", "b_shingles")
    return matched.mapInArrow(verify, "a long, b long")


def _sets_of(documents: DataFrame, size: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, outlines, odd, counts = [], [], [], []
            for s in shingle_sets(batch.column(1), size):
                own.append(s.tobytes())
                histogram = np.bincount(mix(s, 3) % np.uint64(HISTOGRAM_BINS), minlength=HISTOGRAM_BINS)
                folded = np.bincount(mix(s, 4) & np.uint64(1023), minlength=1024) & 1
                outlines.append(np.minimum(histogram, 255).astype(np.uint8).tobytes() + np.packbits(folded.astype(np.uint8)).tobytes())
                odd.append(parities(s))
                counts.append(len(s))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(own, pa.binary()), pa.array(outlines, pa.binary()), pa.array(odd, pa.binary()), pa.array(counts, pa.int64())],
                ["doc_id", "shingles", "outline", "parities", "n"],
            )

    return documents.mapInArrow(sets, "doc_id long, shingles binary, outline binary, parities binary, n long")


def _sent_if_few(ids: DataFrame) -> DataFrame:
    """Ids to join with texts; unless there are very many, the texts stay where they are."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _first_of_classes(texts: DataFrame, keyed: DataFrame, classes: DataFrame) -> DataFrame:
    """The texts whose document stands for a class; the others are mostly far fewer."""
    first = classes.select(F.col("class_id").alias("doc_id"))
    others = keyed.select("doc_id").distinct().join(first, "doc_id", "left_anti").where("doc_id is not null")
    return texts.where("doc_id is not null").join(_sent_if_few(others), "doc_id", "left_anti")


def near_duplicate_groups(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by Jaccard similarity of their word shingles.

    Returns (doc_id, n_shingles, component_id), one row per input row;
    component_id is the smallest doc_id reachable by links.  Documents without
    words link with nothing.  Rows with a null doc_id get a null component.
    Rows that repeat a doc_id with equal text are one document; with different
    texts, each text is compared and the id joins their groups.

    The result is a stored table; the far larger ones behind it are removed.
    """
    return stored_alone(documents.sparkSession, "near-copies", lambda: _groups(documents, size, percent))


def _groups(documents: DataFrame, size: int, percent: int) -> DataFrame:
    spark = documents.sparkSession
    batch_rows(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    keyed = stored(texts.mapInArrow(_set_keys(size), "doc_id long, n_shingles long, set_key binary"), "shingle-sets")
    classes = stored(
        keyed.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("class_id")), "set-classes"
    )
    first = _first_of_classes(texts, keyed, classes)
    n_documents = keyed.count()
    common = spark.sparkContext.broadcast(_common_shingles(first, n_documents, size))
    marked = first.mapInArrow(_signature_rows(size, percent, common), "signature long, doc_id long")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    batch_rows(spark, 10_000)

    def several(rows: DataFrame) -> DataFrame:
        found = rows.repartition(parts, "signature").sortWithinPartitions("signature")
        return stored(found.mapInArrow(_shared_signatures, "signature long, doc_id long"), "shared-signatures")

    shared = several(_with_enough(several(marked)))
    batch_rows(spark, 500)
    candidates = shared.select("doc_id").distinct()
    sets = stored(_sets_of(texts.join(_sent_if_few(candidates), "doc_id", "left_semi"), size), "candidate-sets")

    # Compare the members of each signature with the one that shares most with others.
    counts = shared.groupBy("signature").agg(F.count("*").alias("members"))
    weights = shared.join(counts, "signature").groupBy("doc_id").agg(F.sum("members").alias("weight"))
    centres = shared.join(weights, "doc_id").groupBy("signature").agg(F.max_by("doc_id", F.struct("weight", "doc_id")).alias("centre"))
    pairs = shared.join(centres, "signature").where("doc_id != centre").select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b"))
    links = stored(_links(pairs.distinct(), sets, percent), "near-links")
    found = components(links)

    # Compare those that are still apart, in blocks of bounded size.  Signatures with
    # the same members say the same, so one of them is enough.
    labelled = shared.join(found, F.col("doc_id") == F.col("node"), "left").select(
        "signature", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    mixed = labelled.groupBy("signature").agg(
        F.min("component").alias("least"),
        F.max("component").alias("most"),
        F.count("*").alias("members"),
        F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("content"),
    )
    mixed = mixed.where("least < most").groupBy("members", "content").agg(F.min("signature").alias("signature"))
    mixed = mixed.select("signature", "members", F.ceil(F.col("members") / BLOCK_ROWS).cast("int").alias("blocks"))
    blocks = (
        labelled.join(mixed, "signature")
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("signature", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "doc_id", "component", "members")
    )
    blocks = stored(blocks, "members-apart")
    outlines = sets.select("doc_id", "outline", "n", F.col("parities").alias("whole"))
    passes = max(1, math.ceil(blocks.count() / max(1, PASS_ROWS * n_documents)))
    across = spark.createDataFrame([], "a long, b long")
    for i in range(passes):
        found_here = (
            blocks.where(F.pmod(F.xxhash64("signature", "low", "high"), F.lit(passes)) == i)
            .join(outlines, "doc_id")
            .withColumn("parities", F.when(F.col("members") >= FAMILY_ROWS, F.col("whole")))
            .select("signature", "low", "high", "doc_id", "component", "outline", "n", "parities")
            .repartition(parts, "signature", "low", "high")
            .sortWithinPartitions("signature", "low", "high")
            .mapInArrow(_close_across(percent), "a long, b long")
        )
        across = across.union(stored(found_here.distinct(), "pairs-apart"))
    across = across.distinct()
    more = _links(across, sets, percent)

    # Rows that repeat an id with another text tie their classes together.
    ties = keyed.where("doc_id is not null").join(classes, "set_key").where("doc_id != class_id")
    final = components(links.union(more).union(ties.select(F.col("class_id").alias("a"), F.col("doc_id").alias("b"))))
    return keyed.join(final, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked at 85 % similarity of their four-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), size=4, percent=85)
