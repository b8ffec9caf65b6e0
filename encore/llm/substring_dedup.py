"""Removal of long repeated passages through a compacted De Bruijn graph.

Every run of ``window`` consecutive words is an edge of a De Bruijn graph over
word sequences.  An edge is repeated if its words also start in a document
with a smaller id, and the words it covers there are removed.

Edges are never gathered one by one.  Each belongs to the bucket of its
anchor, the half-length word sequence in it with the smallest hash.  Equal
edges have equal anchors, and neighbouring edges mostly share one, so a bucket
row is a whole piece of a document's path.  Within a bucket, repeated edges
whose positions advance together in the document and in its source make one
nonbranching piece with source coordinates.  A piece is taken only where the
anchor and the edges on it agree.  Joining the pieces of a document back to
its text puts the paths together again.

A bitmap of the anchors that several documents hold keeps unrepeated text from
being shuffled at all.  Anchors of very many documents are dealt out edge by
edge, so that no bucket grows with the corpus.  Neither changes the result.

Rows without a document id are neither sources nor cut.  Rows that repeat an
id are one document: they don't repeat each other.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.storage import batch_rows, stored
from encore.llm.words import find_words, mix, text_chunks, window_hashes
from encore.sources.tables import read_table

WINDOW_WORDS = 50
#: Anchors held by more documents than this are dealt out edge by edge.
CROWDED_DOCUMENTS = 5000
#: Bits of an anchor bitmap for each anchor in it, and at most.
BITS_PER_ANCHOR, MAX_BITMAP_BITS = 16, 1 << 29


def _edges(column: pa.Array, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """All edges of the texts, in order: (row, position, anchor, edge hash)."""
    size = window // 2
    reach = window - size + 1  # anchors to choose from in one edge
    for begin, _, data, offsets in text_chunks(column):
        words = find_words(data, offsets)
        edges = window_hashes(words.hashes, window)
        if not len(edges):
            continue
        anchors = window_hashes(words.hashes, size, seed=5)
        step = 1
        while 2 * step <= reach:  # the least of each run of 2, 4, 8, ... anchors
            anchors = np.minimum(anchors[:-step], anchors[step:])
            step *= 2
        anchors = np.minimum(anchors[: len(edges)], anchors[reach - step :][: len(edges)])
        counts = np.maximum(np.diff(words.first) - window + 1, 0)
        row = np.repeat(np.arange(len(counts)), counts)
        position = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = words.first[row] + position
        yield row + begin, position, anchors[at], edges[at]


def _anchor_rows(window: int):
    """Distinct anchors of each document: (anchor, doc_id)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, _, anchor, _ in _edges(batch.column(1), window):
                new = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])))
                yield pa.RecordBatch.from_arrays([pa.array(anchor[new].view(np.int64)), pa.array(ids[row[new]])], ["anchor", "doc_id"])

    return rows


def _bitmap(anchors: DataFrame, count: int) -> np.ndarray:
    """A bitmap of bounded size with the bits of all given anchors set."""
    bits = min(MAX_BITMAP_BITS, 1 << max(16, int(BITS_PER_ANCHOR * count).bit_length()))
    words = np.zeros(bits >> 6, dtype=np.uint64)
    place = F.col("anchor").bitwiseAND(F.lit(bits - 1))
    parts = anchors.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(anchor & 63 as int))")).alias("set"))
    if count:
        table = parts.toArrow()
        words[table.column("at").to_numpy()] = table.column("set").to_numpy().view(np.uint64)
    return words


def _marked(bitmap: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    place = anchors & np.uint64((len(bitmap) << 6) - 1)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _path_rows(window: int, repeated, crowded):
    """Pieces of document paths in repeated buckets, each with its edge hashes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, position, anchor, edge in _edges(batch.column(2), window):
                kept = _marked(repeated.value, anchor)
                row, position, anchor, edge = (x[kept] for x in (row, position, anchor, edge))
                if not len(row):
                    continue
                alone = _marked(crowded.value, anchor)
                bucket = np.where(alone, mix(edge, 9), anchor)
                new = np.concatenate(
                    ([True], (bucket[1:] != bucket[:-1]) | (row[1:] != row[:-1]) | (position[1:] != position[:-1] + 1))
                )
                begins = np.flatnonzero(new)
                offsets = np.concatenate((begins, [len(row)])).astype(np.int32) * 8
                edges = pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(edge))])
                owner = pa.array(row[begins])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[begins].view(np.int64)), batch.column(0).take(owner), batch.column(1).take(owner), pa.array(position[begins]), edges],
                    ["bucket", "doc_id", "text_key", "position", "edges"],
                )

    return rows


def _repeated_pieces(window: int):
    """Pieces of repeated edges, from path rows sorted by (bucket, doc_id).

    The first occurrence of each edge of the bucket at hand is all that is
    carried from one batch to the next.
    """
    names = ["doc_id", "text_key", "start", "end", "source_id", "source_start"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = None
        for batch in batches:
            if not batch.num_rows:
                continue
            edges = batch.column(4)
            lengths = np.diff(np.frombuffer(edges.buffers()[1], np.int32)[edges.offset : edges.offset + len(edges) + 1]) // 8
            edge = np.frombuffer(b"".join(edges.to_pylist()), dtype=np.uint64)
            bucket, doc, text, position = (np.repeat(batch.column(i).to_numpy(), lengths) for i in range(4))
            position = position + np.arange(len(edge)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            old = 0
            if carried is not None:
                old = len(carried[0])
                bucket, edge, doc, text, position = (np.concatenate(x) for x in zip(carried, (bucket, edge, doc, text, position), strict=True))
            order = np.lexsort((edge, bucket))  # stable: documents stay in order
            b, e = bucket[order], edge[order]
            begins = np.concatenate(([True], (b[1:] != b[:-1]) | (e[1:] != e[:-1])))
            source = np.empty(len(order), dtype=np.int64)
            source[order] = order[np.flatnonzero(begins)[np.cumsum(begins) - 1]]
            firsts = order[begins]
            firsts = firsts[bucket[firsts] == bucket[-1]]
            carried = tuple(x[firsts] for x in (bucket, edge, doc, text, position))

            at = np.flatnonzero(doc[source] < doc)
            at = at[at >= old]
            if not len(at):
                continue
            from_doc, from_position = doc[source[at]], position[source[at]]
            new = np.ones(len(at), dtype=bool)
            new[1:] = (
                (np.diff(at) != 1) | (np.diff(doc[at]) != 0) | (np.diff(text[at]) != 0) | (np.diff(position[at]) != 1)
                | (np.diff(from_doc) != 0) | (np.diff(from_position) != 1)
            )
            begin = np.flatnonzero(new)
            end = np.concatenate((begin[1:], [len(at)])) - 1
            columns = (doc[at[begin]], text[at[begin]], position[at[begin]], position[at[end]] + window, from_doc[begin], from_position[begin])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names)

    return pieces


def repeated_pieces(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Where documents repeat earlier ones: word ranges with their source.

    Returns (doc_id, text_key, start, end, source_id, source_start).  Pieces of
    one passage can overlap or adjoin; ``text_key`` tells rows that share an id
    apart.
    """
    spark = documents.sparkSession
    batch_rows(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text").where("doc_id is not null")
    anchors = texts.select("doc_id", "text").mapInArrow(_anchor_rows(window), "anchor long, doc_id long")
    several = anchors.groupBy("anchor").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.count("*").alias("n"))
    several = stored(several.where("least < most").select("anchor", "n"), "repeated-anchors")
    crowded = several.where(F.col("n") > CROWDED_DOCUMENTS)
    repeated_bits, crowded_bits = (spark.sparkContext.broadcast(_bitmap(x, x.count())) for x in (several, crowded))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        texts.mapInArrow(_path_rows(window, repeated_bits, crowded_bits), "bucket long, doc_id long, text_key long, position long, edges binary")
        .repartition(parts, "bucket")
        .sortWithinPartitions("bucket", "doc_id")
        .mapInArrow(_repeated_pieces(window), "doc_id long, text_key long, start long, end long, source_id long, source_start long")
    )


def _without(raw: bytes, starts: np.ndarray, keep: np.ndarray) -> bytes:
    """The text without the dropped words and the white space after them."""
    edges = np.flatnonzero(np.diff(np.concatenate(([True], keep, [True]))))
    starts = np.concatenate((starts, [len(raw)]))
    cuts = [0, *starts[edges].tolist(), len(raw)]
    return b"".join([raw[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)])


def _keep_words(batches: Iterator[pa.RecordBatch], spacing: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, counts, removed = [], [], []
        starts, ends = batch.column(2), batch.column(3)
        for begin, end, data, offsets in text_chunks(batch.column(1)):
            words = find_words(data, offsets)
            raw = data.tobytes()
            for row in range(begin, end):
                first, last = words.first[row - begin], words.first[row - begin + 1]
                change = np.zeros(last - first + 1, dtype=np.int64)
                if starts[row].is_valid:
                    np.add.at(change, starts[row].values.to_numpy(), 1)
                    np.add.at(change, ends[row].values.to_numpy(), -1)
                keep = np.cumsum(change)[:-1] == 0
                if spacing:
                    text = raw[offsets[row - begin] : offsets[row - begin + 1]]
                    kept.append(_without(text, words.starts[first:last] - offsets[row - begin], keep))
                elif keep.all():
                    kept.append(b" ".join(raw[offsets[row - begin] : offsets[row - begin + 1]].split()))
                else:
                    spans = zip(words.starts[first:last][keep].tolist(), words.ends[first:last][keep].tolist(), strict=True)
                    kept.append(b" ".join([raw[x:y] for x, y in spans]))
                counts.append(last - first)
                removed.append(int((~keep).sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), batch.column(4)],
            ["doc_id", "kept_text", "n_words", "n_removed", "others"],
        )


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS, spacing: bool = False) -> DataFrame:
    """Each document row without the words of repeated passages.

    Returns doc_id, kept_text, n_words and n_removed, followed by the other
    input columns except text.  Kept words are joined by one space, or with
    ``spacing`` keep the white space and line breaks they had.
    """
    pieces = repeated_pieces(documents, window).groupBy("doc_id", "text_key")
    cuts = pieces.agg(F.collect_list(F.struct("start", "end")).alias("cuts")).toDF("cut_id", "cut_key", "cuts")
    others = [c for c in documents.columns if c not in ("doc_id", "text")]
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.struct(F.lit(0).alias("_"), *others).alias("others"))
    joined = rows.join(cuts, (F.col("doc_id") == F.col("cut_id")) & (F.xxhash64("text") == F.col("cut_key")), "left")
    joined = joined.select("doc_id", "text", F.col("cuts.start").alias("starts"), F.col("cuts.end").alias("ends"), "others")
    number = F.lit(0).cast("long")
    schema = rows.select("doc_id", F.col("text").alias("kept_text"), number.alias("n_words"), number.alias("n_removed"), "others").schema
    result = joined.mapInArrow(lambda batches: _keep_words(batches, spacing), schema)
    added = ["doc_id", "kept_text", "n_words", "n_removed"]
    return result.select(*added, *(F.col("others")[c].alias(c) for c in others if c not in added))


def repeated_passage_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Passage dedup of the documents table, as counts and a digest of each kept text."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
