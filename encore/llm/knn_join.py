"""Exact top-k inner products by a Voronoi join.

Vectors are assigned to the nearest of a few pivots, sampled from the data.
For each cell of candidates a summary holds its size and radius.  The inner
product of a query and any vector of a cell is bounded by the query's product
with the pivot plus its length times the radius.  From the summaries each group
of queries gets a score that its k-th best match reaches for sure; only cells
whose bound reaches that score are sent to the group, in blocks of bounded
size, and solved there.  The k best of each block are merged.

Components are floor(256 * x), so products are exact integers.  Vectors that
are null, or hold a null or a non-finite component, take no part.  Vectors are
compared with those of equal length only.  Ties go to the smaller id.  Repeated
ids are separate candidates; a query is never matched with its own id.  A query that
is repeated gets one list, and one list for each vector if its id has several.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.storage import stored
from encore.sources.tables import read_table

SCALE = 256
PIVOTS = 24
#: Rows of one block; cells and query groups with more are split.
BLOCK_ROWS = 20_000
QUERY_BLOCK_ROWS = 2_000


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) with integer components, for vectors that take part."""
    scaled = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")))
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(fine).select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("vector"))


def _cells(pivots: np.ndarray):
    """Assign vectors to their nearest pivot: adds cell and distance."""

    def assign(frames):
        lengths = (pivots**2).sum(axis=1)
        for frame in frames:
            if not len(frame):
                continue
            own = np.stack(frame["vector"].to_numpy()).astype(np.float64)
            squares = np.maximum((own**2).sum(axis=1)[:, None] - 2 * own @ pivots.T + lengths, 0)
            cell = squares.argmin(axis=1)
            distance = np.sqrt(squares[np.arange(len(own)), cell])
            yield frame.assign(cell=cell.astype(np.int32), distance=distance, size=np.sqrt((own**2).sum(axis=1)))

    return assign


def _needed_pairs(queries: pd.DataFrame, cells: pd.DataFrame, pivots: np.ndarray, k: int) -> list[tuple[int, int]]:
    """Query groups with the candidate cells that can hold one of their k best.

    Both arguments are summaries, one row per cell: members, the largest
    distance to the pivot (radius) and the largest vector length.
    """
    products = pivots @ pivots.T
    lengths = np.sqrt((pivots**2).sum(axis=1))
    pairs = []
    for group in queries.itertuples():
        # q = p + r with |r| <= radius, likewise for candidates.
        apart = np.array([group.radius * lengths[c.cell] + lengths[group.cell] * c.radius + group.radius * c.radius for c in cells.itertuples()])
        middle = products[group.cell, cells["cell"].to_numpy()]
        low, high = middle - apart, middle + apart
        best = np.argsort(-low)
        # The query itself may be a member, so k + 1 are needed.
        enough = np.cumsum(cells["members"].to_numpy()[best]) >= k + 1
        sure = low[best[int(np.argmax(enough))]] if enough.any() else -np.inf
        slack = 1e-6 * (np.abs(middle) + apart + 1)
        pairs += [(int(group.cell), int(c)) for c in cells["cell"].to_numpy()[high + slack >= sure]]
    return pairs


def _solve(k: int):
    def solve(key, queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "query": [], "vec_id": [], "score": []}).astype("int64")
        if not len(queries) or not len(candidates):
            return empty
        candidates = candidates.sort_values("vec_id", kind="stable")
        ids = candidates["vec_id"].to_numpy()
        data = np.stack(candidates["vector"].to_numpy()).astype(np.float64)
        out = []
        for query_id, query, vector in zip(queries["query_id"], queries["query"], queries["vector"], strict=True):
            scores = data @ np.asarray(vector, dtype=np.float64)
            scores[ids == query_id] = -np.inf
            if len(scores) > k:
                least = np.partition(scores, len(scores) - k)[len(scores) - k]
                at = np.flatnonzero(scores >= least)
            else:
                at = np.arange(len(scores))
            at = at[np.argsort(-scores[at], kind="stable")][:k]
            at = at[np.isfinite(scores[at])]
            out.append(pd.DataFrame({"query_id": query_id, "query": query, "vec_id": ids[at], "score": scores[at].astype(np.int64)}))
        return pd.concat(out, ignore_index=True) if out else empty

    return solve


def nearest_by_product(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The k candidates with the highest inner product for each query.

    Both inputs are (vec_id, embedding).  Returns query_id, rank (from 1),
    vec_id and score.  A query without any candidate has no rows.
    """
    candidates, queries = usable_vectors(candidates), usable_vectors(queries).distinct()
    results = None
    for (width,) in sorted(candidates.select(F.size("vector")).distinct().collect()):
        found = _nearest_of_width(*(x.where(F.size("vector") == width) for x in (queries, candidates)), k)
        results = found if results is None else results.unionByName(found)
    if results is None:
        results = queries.sparkSession.createDataFrame([], "query_id long, query long, vec_id long, score long")
    # The structs sort by score, then by smaller id; each block gave k at most.
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))), 1, k)
    merged = results.groupBy("query_id", "query").agg(best.alias("best"))
    ranked = merged.select("query_id", F.posexplode("best").alias("at", "match"))
    return ranked.select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "match.vec_id", (-F.col("match.minus")).alias("score"))


def _nearest_of_width(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    # Pivots are distinct vectors with the smallest hashes: a bounded, repeatable sample.
    sample = candidates.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(PIVOTS).collect()
    pivots = np.array([r["vector"] for r in sample], dtype=np.float64)
    schema = "vec_id long, vector array<long>, cell int, distance double, size double"
    placed, asked = (stored(x.mapInPandas(_cells(pivots), schema), "vector-cells") for x in (candidates, queries))
    summary = [
        x.groupBy("cell").agg(F.count("*").alias("members"), F.max("distance").alias("radius")).toPandas().sort_values("cell") for x in (asked, placed)
    ]
    pairs = _needed_pairs(*summary, pivots, k)
    spark = candidates.sparkSession
    blocks = [dict(zip(x["cell"], -(-x["members"] // rows), strict=True)) for x, rows in zip(summary, (QUERY_BLOCK_ROWS, BLOCK_ROWS), strict=True)]
    # One row per pair of blocks would grow with their product; each side gets its own list.
    wanted = [(g, c, int(blocks[0][g]), int(blocks[1][c])) for g, c in pairs]
    wanted_by_group, wanted_by_cell = (spark.createDataFrame(wanted, "g int, c int, g_blocks int, c_blocks int") for _ in range(2))
    left = (
        asked.join(F.broadcast(wanted_by_group), F.col("cell") == F.col("g"))
        .withColumn("g_block", F.pmod(F.xxhash64("vec_id"), "g_blocks").cast("int"))
        .withColumn("c_block", F.explode(F.sequence(F.lit(0), F.col("c_blocks") - 1)))
        .select("g", "c", "g_block", "c_block", F.col("vec_id").alias("query_id"), F.xxhash64("vector").alias("query"), "vector")
    )
    right = (
        placed.join(F.broadcast(wanted_by_cell), F.col("cell") == F.col("c"))
        .withColumn("c_block", F.pmod(F.xxhash64("vec_id"), "c_blocks").cast("int"))
        .withColumn("g_block", F.explode(F.sequence(F.lit(0), F.col("g_blocks") - 1)))
        .select("g", "c", "g_block", "c_block", "vec_id", "vector")
    )
    keys = ["g", "c", "g_block", "c_block"]
    return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(_solve(k), "query_id long, query long, vec_id long, score long")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_by_product(vectors.where(F.col("vec_id") % 50 == 0), vectors)
