"""Attaching global totals to aggregated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Append the columns of ``total``, a global aggregate of exactly one row.

    The one-row side is broadcast on a constant key, so the join is a map-side
    lookup whatever the size of ``df``.
    """
    one = F.lit(0).alias("_one")
    return df.select("*", one).join(F.broadcast(total.select("*", one)), "_one").drop("_one")


def with_shares(counts: DataFrame, measure: str, name: str = "share") -> DataFrame:
    """Append ``name`` = ``measure`` divided by its total over all rows."""
    total = counts.agg(F.sum(measure).alias("_total"))
    return attach_total(counts, total).withColumn(
        name, F.col(measure) / F.col("_total")).drop("_total")
