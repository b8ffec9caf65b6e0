"""Near copies among embeddings, found by lattice hashing.

Each of several tables projects a vector at random to blocks of eight numbers
and takes the nearest point of the E8 lattice in each block; the points name the
vector's cell.  A vector is filed in its own cell and also asks the neighbouring
cells that lie closest to it.  Vectors that meet in a cell are compared by exact
cosine, and verified links join them into groups.  All members of a group are
then compared with each other, so the number of links of a vector counts every
member that is close enough, whether or not the two met in a cell.

Only equal labels are compared.  Equal vectors are handled once, with their
number.  Meeting places of more than ``BLOCK_ROWS`` vectors are cut into blocks,
and each pair of blocks is a piece of work of its own.  A single pair at
exactly the wanted cosine of 0.98 is missed about once in a hundred thousand times.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import components
from encore.llm.storage import stored, stored_alone
from encore.llm.words import mix
from encore.sources.tables import read_table

COSINE = 0.98
TABLES = 8
#: Lattice blocks that together name a cell, and their scale against unit vectors.
BLOCKS, CELL_WIDTH = 2, 0.6
#: Neighbouring cells asked in each table, besides the vector's own.
PROBES = 8
BLOCK_ROWS = 2000


def shortest_vectors() -> np.ndarray:
    """The 240 shortest vectors of the E8 lattice: the steps to neighbouring cells."""
    whole = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    halves = [np.array(signs) / 2 for signs in product((1, -1), repeat=8) if signs.count(-1) % 2 == 0]
    return np.array(whole + halves)


def _even_point(x: np.ndarray) -> np.ndarray:
    """Nearest whole-number point with an even sum."""
    point = np.rint(x)
    off = x - point
    worst = np.abs(off).argmax(axis=1)
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    point[odd, worst[odd]] += np.where(off[odd, worst[odd]] >= 0, 1, -1)
    return point


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """Nearest point of the E8 lattice for each row of eight numbers."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def cells(unit: np.ndarray, table: int) -> np.ndarray:
    """Keys of the cells of each unit vector: its own, then the closest neighbours."""
    rng = np.random.default_rng([table, unit.shape[1]])
    plane = rng.normal(size=(unit.shape[1], 8 * BLOCKS)) / (np.sqrt(8) * CELL_WIDTH)
    weights = rng.integers(0, 1 << 63, size=(BLOCKS, 8)).astype(np.uint64)
    placed = (unit @ plane + rng.uniform(0, 2, size=8 * BLOCKS)).reshape(-1, 8)
    points = nearest_lattice_point(placed)
    steps = shortest_vectors()
    # Keys are linear in the points' doubled coordinates, so a step adds a constant.
    keys = ((2 * points).astype(np.int64).astype(np.uint64).reshape(-1, BLOCKS, 8) * weights).sum(axis=(1, 2), dtype=np.uint64)
    moves = (weights[:, None, :] * (2 * steps).astype(np.int64).astype(np.uint64)).sum(axis=2, dtype=np.uint64).ravel()
    towards = ((placed - points) @ steps.T).reshape(len(unit), -1)
    closest = np.argpartition(-towards, PROBES, axis=1)[:, :PROBES]
    return np.column_stack([keys, keys[:, None] + moves[closest]])


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1)[:, None]
    return rows / np.sqrt((rows**2).sum(axis=1))[:, None]


def _file(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for width, same in frame.groupby(frame["vector"].map(len)):
            unit, label = _unit(same["vector"]), mix(same["label"].to_numpy().astype(np.uint64), int(width))
            for table in range(TABLES):
                keys = mix(cells(unit, table) + label[:, None], table)
                own = np.zeros(keys.shape, dtype=bool)
                own[:, 0] = True
                yield pd.DataFrame({"cell": keys.ravel().view(np.int64), "member": np.repeat(same["member"].to_numpy(), keys.shape[1]), "own": own.ravel()})


def sorted_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Groups of equal keys, from batches that are sorted by these keys."""
    left = None
    for frame in frames:
        frame = frame if left is None else pd.concat([left, frame], ignore_index=True)
        if not len(frame):
            continue
        values = frame[keys].to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], (values[1:] != values[:-1]).any(axis=1))))
        for start, end in pairwise(starts):
            yield frame.iloc[start:end]
        left = frame.iloc[starts[-1] :]
    if left is not None:
        yield left


def _block_pairs(members: DataFrame, group: str) -> DataFrame:
    """Deal the members of each group to pairs of blocks, so that any two meet once.

    ``size`` holds the group's number of members.  Partitions hold whole pairs,
    sorted by them.
    """
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    dealt = members.withColumn("block", F.pmod(F.xxhash64("member"), blocks).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    keys = [group, "low", "high"]
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("size", "other")
    return dealt.repartition(*keys).sortWithinPartitions(*keys)


def _links(cosine: float):
    """Link each vector of a cell to the first one of its group there."""

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in sorted_groups(frames, ["cell", "low", "high"]):
            unit, ids = _unit(found["vector"]), found["member"].to_numpy()
            near = unit @ unit.T >= cosine
            first = np.full(len(ids), -1)
            for i in np.flatnonzero(near.sum(axis=1) > 1):
                reached = np.array([i]) if first[i] < 0 else np.zeros(0, dtype=int)
                while len(reached):
                    first[reached] = i
                    reached = np.flatnonzero(near[reached].any(axis=0) & (first < 0))
            linked = np.flatnonzero((first >= 0) & (first != np.arange(len(ids))))
            if len(linked):
                yield pd.DataFrame({"a": ids[linked], "b": ids[first[linked]]})

    return link


def _count(cosine: float):
    """Rows of a group close to each of its vectors, equal ones left out."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in sorted_groups(frames, ["component", "low", "high"]):
            unit, copies = _unit(found["vector"]), found["copies"].to_numpy()
            near = unit @ unit.T >= cosine
            np.fill_diagonal(near, False)
            if found["low"].iat[0] != found["high"].iat[0]:
                block = found["block"].to_numpy()
                near &= block[:, None] != block
            yield pd.DataFrame({"member": found["member"], "near": near @ copies})

    return count


def near_vector_groups(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links and group of every vector of (vec_id, embedding, label).

    Returns one row per input row: vec_id, n_links (other rows of the same label
    with at least this cosine), component_id (smallest vec_id reachable by links,
    itself included) and kept (whether that is its own id).

    Vectors that are null, all zero, or hold a null or non-finite component, and
    those without a label or an id, link with nothing; so do vectors of different
    length.  Rows that repeat an id count as separate vectors.  Other columns are
    ignored.  An empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)

    def grouped() -> DataFrame:
        distinct = rows.where(usable).groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        distinct = stored(distinct.withColumn("member", F.monotonically_increasing_id()), "vectors")
        filed = stored(distinct.select("member", "label", "vector").mapInPandas(_file, "cell long, member long, own boolean"), "cells")
        shared = filed.groupBy("cell").agg(F.count("*").alias("size"), F.bool_or("own").alias("owned")).where("owned and size > 1")
        met = filed.join(shared, "cell").select("cell", "size", "member").join(distinct.select("member", "vector"), "member")
        groups = components(_block_pairs(met, "cell").mapInPandas(_links(cosine), "a long, b long"))
        grouped = groups.distinct().withColumnRenamed("node", "member").join(distinct, "member")
        sizes = grouped.groupBy("component").agg(F.count("*").alias("size"), F.min("vec_id").alias("component_id"))
        grouped = stored(grouped.join(sizes, "component"), "groups")
        compared = _block_pairs(grouped.select("component", "size", "member", "vector", "copies"), "component")
        counts = compared.mapInPandas(_count(cosine), "member long, near long").groupBy("member").agg(F.sum("near").alias("near"))
        linked = grouped.select("member", "component_id").join(counts, "member")
        return distinct.join(linked, "member", "left").select(
            "label", "vector", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"), F.least("vec_id", "component_id").alias("component_id")
        )

    found = stored_alone(vectors.sparkSession, "vector-groups", grouped).withColumnsRenamed({"label": "of_label", "vector": "of_vector"})
    joined = rows.join(found, usable & (F.col("label") == F.col("of_label")) & (F.col("vector") == F.col("of_vector")), "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-copy groups of all rows of the embeddings table."""
    return near_vector_groups(read_table(spark, folder, "embeddings"))
