"""Packing of tokenised documents by lexical retrieval.

Documents are tokenised once.  Stretches that fill a window on their own are
cut off; what is left of each document, its rest, is packed with the rests most
like it.  Likeness is BM25 between whole texts, over all their token ids.

The index is sharded by content, so that like documents share a shard wherever
they are stored.  A bounded sample of the documents is split into leaves of like
ones; each document goes to the leaf whose centre is closest.  Whole leaves are
put together until a shard is full.  A leaf that is too large for one shard is cut
by the second closest centre, and what is still too large is dealt out evenly, so
very many copies of one text spread over many shards.

Each shard takes its rests in turn as seeds, ranks all its unused rests for the
seed and fills a window with the best.  The last one is cut where the window ends;
what is over stays in the index.  The rests of the window that a shard can't fill
are sharded and packed again with those of the other shards.  Every window but the
very last is therefore full.

The work grows with the documents, as shards don't grow.  The search is approximate:
a seed doesn't meet like documents of other shards.

A null text is empty and gives the separator only.  Repeated rows are packed
once each.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.storage import batch_rows, stored
from encore.sources.tables import read_table

WINDOW_TOKENS = 2048
SEPARATOR_ID = 1
#: Size of an index shard: the tokens of its rests, and so many more for each rest.
SHARD_TOKENS, REST_TOKENS = 4_000_000, 500
#: Documents that the leaves are learnt from, at most about this many.
SAMPLE_DOCUMENTS = 20_000
#: Leaves of the index, at most.
LEAVES = 512
#: Numbers that describe a document when its leaf is chosen.
DIMENSIONS = 64
#: Tasks that pack shards, at most; beyond that each packs several, one after the other.
MOST_TASKS = 100_000
#: Seeds that are scored at once.
BLOCK_SEEDS = 64
#: Tokens in more than this share of a shard's rests are compared as a dense matrix, the most frequent first.
DENSE_SHARE, DENSE_TOKENS = 1 / 32, 2048
K1, B = 1.2, 0.75

WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """A byte-level BPE tokenizer read from its JSON file.  Ids fit in 16 bits."""

    def __init__(self, definition: bytes):
        import tiktoken

        parsed = json.loads(definition)
        vocabulary = parsed["model"]["vocab"]
        # The file writes each byte as a printable character; the others follow from 256.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        spelled = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        ranks = {bytes(spelled[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self.special = tuple(special)
        self.encoding = tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        if self.encoding.max_token_value >= 1 << 16:
            raise ValueError("token ids must fit in 16 bits")
        self.definition = definition

    def ids(self, text: str, special: bool = True) -> np.ndarray:
        """Ids of a text; the strings of special tokens count as such, or as plain text."""
        allowed = "all" if special and any(s in text for s in self.special) else set()
        try:
            return self.encoding.encode_to_numpy(text, allowed_special=allowed, disallowed_special=())
        except ValueError:  # a run of white space too long for its pattern
            return self._slowly(text, special)

    def _slowly(self, text: str, special: bool) -> np.ndarray:
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(self.definition.decode())
        library.encode_special_tokens = not special
        return np.array(library.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 16-bit integers; special tokens in the text count as such."""
        return self.ids(text).astype("<u2").tobytes()


@lru_cache(maxsize=2)
def tokenizer_of(definition: bytes) -> ByteTokenizer:
    return ByteTokenizer(definition)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize(documents: DataFrame, tokenizer_path: str | None = None, window: int = WINDOW_TOKENS) -> DataFrame:
    """(row, doc_id, ids): each text's ids and the separator, as 16-bit integers.

    ``row`` tells repeated rows apart.  As many numbers after it are left free as
    the document fills windows on its own.
    """
    batch_rows(documents.sparkSession)
    definition = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_path or default_tokenizer()).read_bytes())
    end = np.array([SEPARATOR_ID], dtype="<u2").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(definition.value)
        row = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids = [tokenizer.encode(t or "") + end for t in part.column(1).to_pylist()]
                rows = row + np.cumsum([0] + [1 + len(x) // 2 // window for x in ids])
                row = int(rows[-1])
                yield pa.RecordBatch.from_arrays([pa.array(rows[:-1]), part.column(0), pa.array(ids, pa.binary())], ["row", "doc_id", "ids"])

    return documents.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(encode, "row long, doc_id long, ids binary")


class Terms(NamedTuple):
    """Distinct tokens of consecutive texts: text i has those from ``edges[i]`` to ``edges[i + 1]``."""

    tokens: np.ndarray
    values: np.ndarray
    edges: np.ndarray


def flat(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a binary column, one row after the other, and where each row begins and ends."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, edges, data = column.buffers()
    edges = np.frombuffer(edges, dtype=np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    numbers = np.frombuffer(data, dtype=np.uint8)[edges[0] : edges[-1]].view(kind)
    return numbers, (edges - edges[0]) // numbers.itemsize


def binary_rows(numbers: np.ndarray, edges: np.ndarray) -> pa.Array:
    """A binary column of the numbers of each row; the inverse of ``flat``."""
    offsets = (edges * numbers.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(numbers))])


def count_tokens(ids: np.ndarray, edges: np.ndarray) -> Terms:
    """Distinct tokens of each text and how often it has them."""
    keys = np.repeat(np.arange(len(edges) - 1, dtype=np.uint32 if len(edges) <= 1 << 16 else np.uint64) << 16, np.diff(edges)) | ids
    keys.sort()
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    times, keys = np.diff(first, append=len(keys)), keys[first]
    return Terms(keys.astype(np.uint16), times, np.searchsorted(keys >> 16, np.arange(len(edges))))


def weigh_tokens(ids: np.ndarray, edges: np.ndarray, idf: np.ndarray, mean_length: float) -> Terms:
    """Distinct tokens of each text and what each adds to its BM25 score."""
    tokens, times, own = count_tokens(ids, edges)
    norm = np.repeat(K1 * (1 - B + B * np.diff(edges) / mean_length), np.diff(own))
    return Terms(tokens, (idf[tokens] * times * (K1 + 1) / (times + norm)).astype(np.float32), own)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that hold each token; at -1 all documents, at -2 their tokens."""
    counts, documents, tokens = np.zeros(1 << 16, dtype=np.int64), 0, 0
    for batch in batches:
        if batch.num_rows:
            ids, edges = flat(batch.column(0), "<u2")
            counts += np.bincount(count_tokens(ids, edges).tokens, minlength=1 << 16)
            documents += batch.num_rows
            tokens += len(ids)
    held = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate((held, [-1, -2]))), pa.array(np.concatenate((counts[held], [documents, tokens])))], ["token", "n"]
    )


class IndexShard:
    """BM25 over texts: postings sorted by token id, and a matrix for frequent tokens."""

    def __init__(self, weighted: Terms):
        self.own, self.count = weighted, len(weighted.edges) - 1
        terms, weights = weighted.tokens, weighted.values.astype(np.float32)
        units = np.repeat(np.arange(self.count), np.diff(weighted.edges))
        held = np.bincount(terms, minlength=1 << 16)
        frequent = np.argsort(-held, kind="stable")[:DENSE_TOKENS]
        frequent = frequent[held[frequent] > self.count * DENSE_SHARE]
        self.column = np.full(1 << 16, -1)
        self.column[frequent] = np.arange(len(frequent))
        at = self.column[terms]
        self.dense = np.zeros((len(frequent), self.count), dtype=np.float32)
        self.dense[at[at >= 0], units[at >= 0]] = weights[at >= 0]
        terms, units, weights = terms[at < 0], units[at < 0], weights[at < 0]
        order = np.argsort(terms, kind="stable")
        self.units, self.weights = units[order], weights[order]
        self.edges = np.searchsorted(terms[order], np.arange((1 << 16) + 1))

    def scores(self, seeds: np.ndarray) -> np.ndarray:
        """BM25 score of every text for all tokens of each seed: (seeds, texts)."""
        own = [self.own.tokens[self.own.edges[s] : self.own.edges[s + 1]] for s in seeds]
        terms = np.concatenate(own).astype(np.int64)
        query = np.repeat(np.arange(len(seeds)), [len(tokens) for tokens in own])
        at = self.column[terms]
        asked = np.zeros((len(seeds), len(self.dense)), dtype=np.float32)
        asked[query[at >= 0], at[at >= 0]] = 1
        terms, query = terms[at < 0], query[at < 0]
        sizes = self.edges[terms + 1] - self.edges[terms]
        places = np.arange(sizes.sum()) + np.repeat(self.edges[terms] - np.cumsum(sizes) + sizes, sizes)
        cells = np.repeat(query * self.count, sizes) + self.units[places]
        rare = np.bincount(cells, self.weights[places], minlength=len(seeds) * self.count)
        return asked @ self.dense + rare.reshape(len(seeds), self.count).astype(np.float32)


def _fill(shard: IndexShard, lengths: np.ndarray, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Windows of (rest, first token, tokens); only the last may be short."""
    taken = np.zeros(len(lengths), dtype=np.int64)
    unused = lengths > 0
    while unused.any():
        seeds = np.flatnonzero(unused)[:BLOCK_SEEDS]
        for seed, scores in zip(seeds, shard.scores(seeds), strict=True):
            if not unused[seed]:
                continue
            scores[~unused] = -1
            scores[seed] = np.inf
            pieces, room, several = [], window, 8
            while room and unused.any():
                several = min(several * 4, len(scores))
                best = np.argpartition(-scores, several - 1)[:several] if several < len(scores) else np.arange(len(scores))
                for i in best[np.lexsort((best, -scores[best]))]:
                    if room and unused[i]:
                        size = min(room, int(lengths[i] - taken[i]))
                        pieces.append((int(i), int(taken[i]), size))
                        taken[i] += size
                        room -= size
                        unused[i] = taken[i] < lengths[i]
            yield pieces


@lru_cache(maxsize=1)
def _directions() -> np.ndarray:
    """A random direction for each token id."""
    return np.random.default_rng(1).standard_normal((1 << 16, DIMENSIONS), dtype=np.float32)


def describe(weighted: Terms) -> np.ndarray:
    """A unit vector for each text; texts with like BM25 weights have like vectors."""
    spans = [slice(*span) for span in pairwise(weighted.edges)]
    vectors = np.stack([weighted.values[span] @ _directions()[weighted.tokens[span]] for span in spans])
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def learn_leaves(sample: np.ndarray, size: float) -> np.ndarray:
    """Centres of groups of like vectors, with like groups next to each other.

    The largest group is halved by two-means until all have at most ``size``
    vectors or there are ``LEAVES`` of them.
    """
    groups = [sample] if len(sample) else [np.zeros((1, DIMENSIONS), dtype=np.float32)]
    whole: set[int] = set()
    while len(groups) < LEAVES:
        at = max(range(len(groups)), key=lambda i: 0 if id(groups[i]) in whole else len(groups[i]))
        group = groups[at]
        if id(group) in whole or len(group) <= max(size, 1):
            break
        first = group[np.argmin(group @ group.mean(axis=0))]
        centres = np.stack((first, group[np.argmin(group @ first)]))
        for _ in range(10):
            second = group @ (centres[1] - centres[0]) > (centres[1] @ centres[1] - centres[0] @ centres[0]) / 2
            if second.all() or not second.any():
                break
            centres = np.stack((group[~second].mean(axis=0), group[second].mean(axis=0)))
        if second.all() or not second.any():
            whole.add(id(group))
        else:
            groups[at : at + 1] = [group[~second], group[second]]
    return np.stack([g.mean(axis=0) for g in groups]).astype(np.float32)


def _describe_sample(idf: np.ndarray, mean_length: float):
    def describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = describe(weigh_tokens(*flat(batch.column(0), "<u2"), idf, mean_length))
                yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in vectors], pa.binary())], ["vector"])

    return describe_batches


RESTS_SCHEMA = (
    "row long, doc_id long, doc_tokens long, start long, tokens long, leaf int, second int, ids binary, terms binary, weights binary"
)
PACKED_SCHEMA = RESTS_SCHEMA + ", ids_crc32 long, sequence_id long, offset long, piece binary"
PIECES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def _index_rests(idf: np.ndarray, mean_length: float, centres: np.ndarray, window: int):
    """What is left of each document, with its leaf and what the index holds of it."""
    lengths = (centres * centres).sum(axis=1) / 2
    names = ["row", "doc_id", "doc_tokens", "start", "tokens", "leaf", "second", "ids", "terms", "weights"]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = pc.binary_length(batch.column("ids")).to_numpy().astype(np.int64) // 2
            batch, tokens = batch.filter(pa.array(tokens % window > 0)), tokens[tokens % window > 0]
            if not batch.num_rows:
                continue
            ids, edges = flat(batch.column("ids"), "<u2")
            weighted = weigh_tokens(ids, edges, idf, mean_length)
            left = np.arange(len(ids)) >= np.repeat(edges[:-1] + tokens // window * window, tokens)
            closeness = describe(weighted) @ centres.T - lengths
            leaf = closeness.argmax(axis=1)
            closeness[np.arange(len(leaf)), leaf] = -np.inf
            columns = [
                batch.column("row"),
                batch.column("doc_id"),
                pa.array(tokens),
                pa.array(tokens // window * window),
                pa.array(tokens % window),
                pa.array(leaf, pa.int32()),
                pa.array(closeness.argmax(axis=1), pa.int32()),
                binary_rows(ids[left], np.concatenate(([0], np.cumsum(tokens % window)))),
                binary_rows(weighted.tokens, weighted.edges),
                binary_rows(weighted.values.astype("<f2"), weighted.edges),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    return index


def index_rests(tokens: DataFrame, count: int, idf: np.ndarray, mean_length: float, window: int = WINDOW_TOKENS) -> DataFrame:
    """The rests of ``count`` tokenised documents, each with its leaf of the index."""
    sample = tokens.select("ids")
    if count > SAMPLE_DOCUMENTS:
        sample = tokens.where(F.xxhash64("row") < F.lit(int(SAMPLE_DOCUMENTS / count * 2**64) - 2**63)).select("ids")
    vectors = sample.mapInArrow(_describe_sample(idf, mean_length), "vector binary").toArrow().column(0)
    vectors = np.frombuffer(b"".join(vectors.to_pylist()), dtype=np.float32).reshape(-1, DIMENSIONS)
    # Leaves that fill most of a shard: like documents stay together if they fit.
    fitting = SHARD_TOKENS / (REST_TOKENS + min(mean_length, window / 2))
    centres = learn_leaves(vectors, 0.8 * fitting / max(count, 1) * len(vectors))
    return tokens.select("row", "doc_id", "ids").mapInArrow(_index_rests(idf, mean_length, centres, window), RESTS_SCHEMA)


def plan_shards(sizes: list[tuple[int, int, int]], shard_tokens: int) -> list[tuple[int, int, int, int]]:
    """(leaf, second, first shard, shards) for each (leaf, second, tokens).

    Leaves stay whole if they fit in a shard, and so do the parts of larger ones.
    """
    plan, shard, held = [], 0, 0
    for _, leaf in groupby(sorted(sizes), key=lambda size: size[0]):
        parts = list(leaf)
        units = [parts] if sum(tokens for *_, tokens in parts) <= shard_tokens else [[part] for part in parts]
        for unit in units:
            tokens = sum(tokens for *_, tokens in unit)
            if held and held + tokens > shard_tokens:
                shard, held = shard + 1, 0
            several = -(-tokens // shard_tokens)
            plan += [(first, second, shard, several) for first, second, _ in unit]
            shard, held = shard + several - 1, held + tokens if several == 1 else shard_tokens
    return plan


def deal_rests(rests: DataFrame) -> tuple[DataFrame, int]:
    """The rests with the index shard of each, and the number of shards."""
    sizes = rests.groupBy("leaf", "second").agg(F.sum(F.col("tokens") + REST_TOKENS)).collect()  # at most LEAVES squared
    plan = plan_shards([tuple(size) for size in sizes], SHARD_TOKENS)
    shards = max((first + several for *_, first, several in plan), default=1)
    places = rests.sparkSession.createDataFrame(plan, "leaf int, second int, first long, several long")
    shard = F.col("first") + F.pmod(F.xxhash64("row"), F.col("several"))
    return rests.join(F.broadcast(places), ["leaf", "second"]).withColumn("shard", shard).drop("first", "several"), shards


def _pack_shard(window: int, last: bool, with_ids: bool):
    """Pieces of full windows; rests without one have no sequence, unless this is the last shard."""

    def pack(rests: pa.Table) -> pa.Table:
        rests = rests.sort_by("row")
        (terms, edges), (weights, _), (ids, begins) = (flat(rests.column(c), k) for c, k in (("terms", "<u2"), ("weights", "<f2"), ("ids", "<u2")))
        rows, starts, tokens = (rests.column(c).to_numpy() for c in ("row", "start", "tokens"))
        out = []
        for pieces in _fill(IndexShard(Terms(terms, weights, edges)), tokens, window):
            at, full = 0, last or sum(size for *_, size in pieces) == window
            for i, first, size in pieces:
                own = ids[begins[i] + first : begins[i] + first + size]
                if full:
                    wide = own.astype("<u4").tobytes()
                    out.append((i, None, starts[i] + first, size, None, zlib.crc32(wide), rows[pieces[0][0]], at, wide if with_ids else None))
                else:
                    out.append((i, i, starts[i] + first, size, own.tobytes(), None, None, None, None))
                at += size
        picked, over, start, length, left, crc32, sequence, offset, piece = zip(*out, strict=True)
        packed, over = rests.take(pa.array(picked)), pa.array(over, pa.int64())
        columns = {
            "start": pa.array(start, pa.int64()),
            "tokens": pa.array(length, pa.int64()),
            "ids": pa.array(left, pa.binary()),
            "terms": rests.column("terms").take(over),
            "weights": rests.column("weights").take(over),
            "ids_crc32": pa.array(crc32, pa.int64()),
            "sequence_id": pa.array(sequence, pa.int64()),
            "offset": pa.array(offset, pa.int64()),
            "piece": pa.array(piece, pa.binary()),
        }
        names = [field.split()[0] for field in PACKED_SCHEMA.split(", ")]
        return pa.table({name: columns[name] if name in columns else packed.column(name) for name in names})

    return pack


def pack_rests(rests: DataFrame, window: int, with_ids: bool) -> DataFrame:
    """The pieces of all rests, as ``pack_documents`` returns them."""
    placed = None
    while True:
        dealt, shards = deal_rests(rests)
        # More tasks than shards, so that few tasks get several.
        packed = dealt.repartition(min(3 * shards, MOST_TASKS) if shards > 1 else 1, "shard").groupBy("shard")
        packed = stored(packed.applyInArrow(_pack_shard(window, shards == 1, with_ids), PACKED_SCHEMA), "windows")
        pieces = packed.where("sequence_id is not null").withColumnRenamed("tokens", "length")
        pieces = pieces.select(*PIECES, *[F.col("piece").alias("ids")] * with_ids)
        placed = pieces if placed is None else placed.unionByName(pieces)
        if shards == 1:
            return placed
        rests = packed.where("sequence_id is null").drop("ids_crc32", "sequence_id", "offset", "piece")


def _whole_windows(window: int, with_ids: bool):
    """The windows that documents fill on their own."""
    names = PIECES + ["ids"] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []

        def rows() -> pa.RecordBatch:
            columns = zip(names, zip(*out, strict=True), strict=True)
            batch = pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in columns], names)
            out.clear()
            return batch

        for batch in batches:
            for row, doc_id, ids in zip(*(batch.column(i) for i in range(3)), strict=True):
                row, doc_id, ids = row.as_py(), doc_id.as_py(), np.frombuffer(ids.as_buffer(), dtype="<u2")
                for i in range(len(ids) // window):
                    wide = ids[i * window : (i + 1) * window].astype("<u4").tobytes()
                    out.append((doc_id, i * window, window, zlib.crc32(wide), len(ids), row + 1 + i, 0) + ((wide,) if with_ids else ()))
                    if len(out) >= 500:
                        yield rows()
        if out:
            yield rows()

    return cut


def pack_documents(documents: DataFrame, tokenizer_path: str | None = None, window: int = WINDOW_TOKENS, with_ids: bool = False) -> DataFrame:
    """Pack all documents into windows of at most ``window`` tokens.

    Returns one row per piece: doc_id, start (the document's tokens before it),
    length, ids_crc32, doc_tokens, sequence_id, offset (in the sequence), and
    with ``with_ids`` the piece's ids as little-endian 32-bit integers.
    """
    tokens = stored(tokenize(documents, tokenizer_path, window), "tokens")
    counted = tokens.select("ids").mapInArrow(_frequencies, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    totals = dict(zip(counted["token"], counted["n"], strict=True))
    held = counted[counted["token"] >= 0]
    frequency = np.zeros(1 << 16)
    frequency[held["token"].to_numpy()] = held["n"].to_numpy()
    count = int(totals.get(-1, 0))
    idf = np.log1p((count - frequency + 0.5) / (frequency + 0.5))
    mean_length = totals.get(-2, 0) / max(count, 1) or 1.0
    rests = stored(index_rests(tokens, count, idf, mean_length, window), "rests")
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + ", ids binary" * with_ids
    filling = tokens.where(F.octet_length("ids") >= 2 * window).select("row", "doc_id", "ids")
    return pack_rests(rests, window, with_ids).unionByName(filling.mapInArrow(_whole_windows(window, with_ids), schema))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table packed into windows of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
