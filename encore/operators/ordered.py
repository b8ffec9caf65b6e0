"""Ordered scans over keys that may be very hot.

Per-user and per-session measures need the previous or next row of a key in
event order, or a running count.  A plain ``Window.partitionBy(key)`` puts all
rows of a key into one task; a shared test account or an automated client can
hold a large share of all rows, so these helpers split every key by a *bucket*
(for example the hour of the event time) that is non-decreasing along the
order:

1. a window over ``(key, bucket)`` gives the neighbours inside a bucket;
2. an aggregate per ``(key, bucket)`` keeps only the first and last row and the
   row count, one small row per bucket;
3. a window over those bucket rows per key links each bucket to its
   neighbours and gives running totals;
4. a join on ``(key, bucket)`` brings the edge values back to the rows.

The windowed rows of step 1 are checkpointed in the shared checkpoint folder,
so the input is computed once for both branches and keeps its ``(key,
bucket)`` partitioning for steps 2 and 4; only the bucket summary, whose size
grows with the number of buckets and not with the number of rows, is
repartitioned by key.  The ordering must be total (add
unique tie-breakers such as ``partition, offset``) so that all steps agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import cut_lineage


def hour_bucket(t: str | Column = "t", seconds: int = 3600) -> Column:
    """Bucket number of a timestamp: whole ``seconds``-long spans since the epoch."""
    t = F.col(t) if isinstance(t, str) else t
    return F.floor(F.unix_millis(t) / F.lit(seconds * 1000)).cast("long")


def with_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    carry: Sequence[str],
    prev: bool = True,
    next: bool = True,
    running_count: bool = False,
) -> DataFrame:
    """Add ``prev_<c>`` / ``next_<c>`` for each ``c`` in ``carry``.

    The previous and next rows are taken within each key in ascending
    ``order`` (NULLs first, as Spark sorts).  ``prev_<c>`` is NULL on a key's
    first row and ``next_<c>`` on its last; ``has_prev`` / ``has_next`` tell
    those apart from NULL values.  With ``running_count`` a 1-based
    ``row_index`` within the key is added as well.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    b = "_bucket"
    rows = df.withColumn(b, bucket)
    w = Window.partitionBy(*keys, b).orderBy(*order)
    vals = F.struct(*[F.col(c) for c in carry])
    rows = (rows.withColumn("_vals", vals)
            .withColumn("_in_prev", F.lag("_vals").over(w))
            .withColumn("_in_next", F.lead("_vals").over(w))
            .withColumn("_in_idx", F.row_number().over(w)))
    # The windowed rows feed two branches (the rows themselves and their
    # bucket edges); a reliable checkpoint computes the input once, keeps its
    # (key, bucket) partitioning for the edge aggregate, and cuts the lineage.
    rows = cut_lineage(rows)
    vals = F.col("_vals")
    # The first row of a bucket has no in-bucket predecessor, the last none
    # after it.
    edge_rows = rows.where(F.col("_in_prev").isNull() | F.col("_in_next").isNull())
    edges = edge_rows.groupBy(*keys, b).agg(
        F.max(F.when(F.col("_in_prev").isNull(), vals)).alias("_first"),
        F.max(F.when(F.col("_in_next").isNull(), vals)).alias("_last"),
        F.max("_in_idx").alias("_n"),
    )
    wb = Window.partitionBy(*keys).orderBy(b)
    edges = edges.select(
        *keys, b,
        F.lag("_last").over(wb).alias("_bucket_prev"),
        F.lead("_first").over(wb).alias("_bucket_next"),
        (F.sum("_n").over(wb.rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    joined = rows.join(edges, on=[*keys, b], how="inner")
    prev_s = F.coalesce(F.col("_in_prev"), F.col("_bucket_prev"))
    next_s = F.coalesce(F.col("_in_next"), F.col("_bucket_next"))
    extra: list[Column] = []
    if prev:
        extra.append(prev_s.isNotNull().alias("has_prev"))
        extra += [prev_s[c].alias(f"prev_{c}") for c in carry]
    if next:
        extra.append(next_s.isNotNull().alias("has_next"))
        extra += [next_s[c].alias(f"next_{c}") for c in carry]
    if running_count:
        extra.append((F.coalesce(F.col("_before"), F.lit(0)) + F.col("_in_idx")).alias("row_index"))
    return joined.select(*df.columns, *extra)


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: str,
    name: str,
) -> DataFrame:
    """Add ``name``: the running sum of integer column ``value`` within each
    key in ``order``, the current row included, split by ``bucket`` as above."""
    keys, order = list(keys), list(order)
    b = "_bucket"
    rows = df.withColumn(b, bucket)
    w = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = cut_lineage(rows.withColumn("_in_sum", F.sum(value).over(w)))
    totals = rows.groupBy(*keys, b).agg(F.sum(value).alias("_bsum"))
    wb = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, b, F.coalesce(F.sum("_bsum").over(wb), F.lit(0)).alias("_before"))
    joined = rows.join(totals, on=[*keys, b], how="inner")
    return joined.select(*df.columns, (F.col("_before") + F.col("_in_sum")).alias(name))
