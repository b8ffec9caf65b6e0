"""Hilbert-curve sharding: equal runs of documents that are close in metadata.

Language, source and text size are quantised and laid on a Hilbert curve.
Documents sorted by their place on the curve are cut into shards of equal row
counts.  Each shard then covers a small region in all dimensions at once, so
readers that filter on any of them skip most files by their minimum and
maximum codes.

Everything runs as DataFrame functions.  Ranks come from a range-partitioned
sort: each task numbers its own rows and only the counts per task are added up.

Null metadata and null texts are valid: text codes start at 1 and null is 0; a
null text has no bytes.  Repeated rows are separate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.storage import stored
from encore.sources.tables import read_table

SHARDS = 40
#: Bits of each quantised dimension.
DIMENSION_BITS = 5
#: Bytes that storing a document takes besides its text.
ROW_BYTES = 16


def category_code(value: Column) -> Column:
    """A text value's bucket, 1 to 2**DIMENSION_BITS - 1; 0 for null."""
    bucket = F.pmod(F.xxhash64(value), F.lit((1 << DIMENSION_BITS) - 1)) + 1
    return F.when(value.isNull(), F.lit(0)).otherwise(bucket).cast("long")


def size_code(size: Column) -> Column:
    """Half powers of two of a size in bytes, up to the highest code."""
    return F.least(F.floor(2 * F.log2(F.greatest(size / ROW_BYTES, F.lit(1.0)))), F.lit((1 << DIMENSION_BITS) - 1)).cast("long")


def hilbert_index(point: str, dimensions: int, bits: int = DIMENSION_BITS) -> Column:
    """Place on the Hilbert curve of ``point``, an array column of coordinates.

    From the highest bit down, each axis inverts or exchanges the lower bits of
    the first coordinate; the result is Gray-decoded and its bits interleaved.
    Intermediate arrays are bound by a transform over one element, so each is
    computed once.
    """
    n, top = dimensions, bits - 1
    bit = f"shiftleft(1L, {top} - s div {n})"
    axis = f"element_at(p, s % {n} + 1)"
    turned = (
        f"aggregate(sequence(0, {n * top - 1}), {point}, (p, s) -> transform(p, (v, j) -> case "
        f"when ({axis} & {bit}) != 0 then if(j = 0, v ^ ({bit} - 1), v) "
        f"when s % {n} != 0 and j in (0, s % {n}) then v ^ ((p[0] ^ {axis}) & ({bit} - 1)) "
        "else v end))"
    )
    gray = "transform(q, (v, j) -> aggregate(slice(q, 1, j + 1), 0L, (x, y) -> x ^ y))"
    flip = f"aggregate(sequence(1, {top}), 0L, (t, b) -> if((g[{n - 1}] & shiftleft(1L, b)) != 0, t ^ (shiftleft(1L, b) - 1), t))"
    woven = (
        f"aggregate(sequence(0, {n * bits - 1}), 0L, "
        f"(h, s) -> shiftleft(h, 1) | (shiftright(element_at(g, s % {n} + 1) ^ t, {top} - s div {n}) & 1L))"
    )
    for name, value in (("t", flip), ("g", gray), ("q", turned)):
        woven = f"transform(array({value}), {name} -> {woven})[0]"
    return F.expr(woven.replace(" div ", " DIV ").replace(f"- s DIV {n}", f"- cast(s DIV {n} as int)"))


def measure(documents: DataFrame) -> DataFrame:
    """Metadata of each document: doc_id, lang, source, size and text_crc32."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return documents.select("doc_id", "lang", "source", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))


def assign_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give each row a shard and a slot in it by its place on the curve.

    ``documents`` needs doc_id, lang, source and size; all columns are kept.
    Adds the codes, ``shard`` (0 to shards - 1) and ``slot`` (from 0, without
    gaps).  Shards differ by one row at most.  Columns of these names in the
    input are replaced.
    """
    spark = documents.sparkSession
    kept = [c for c in documents.columns if c not in ("lang_code", "source_code", "size_code", "shard", "slot")]
    rows = documents.select(F.struct(*kept).alias("row")).select(
        "row",
        F.array(category_code(F.col("row.lang")), category_code(F.col("row.source")), size_code(F.col("row.size"))).alias("point"),
        F.xxhash64("row.doc_id").alias("spread"),
    )
    placed = rows.withColumn("curve", hilbert_index("point", 3))
    # The spread lets range partitioning cut through a very full cell of the curve.
    order = ["curve", "spread"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = placed.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    ordered = stored(ordered, "curve-order")
    # The upper bits of the place are the task, the lower 33 the row in it.
    counts = ordered.groupBy(F.shiftright("place", 33).alias("task")).agg(F.count("*").alias("n"))
    before = counts.select(
        "task",
        (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("before"),
        F.sum("n").over(Window.partitionBy()).alias("total"),
    )
    ranked = ordered.withColumn("task", F.shiftright("place", 33)).join(F.broadcast(before), "task")
    ranked = ranked.withColumn("rank", F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)))
    ranked = ranked.withColumn("shard", F.expr(f"({shards} * (rank + 1) - 1) DIV total"))
    return ranked.select(
        "row.*",
        *(F.col("point")[i].cast("int").alias(c) for i, c in enumerate(("lang_code", "source_code", "size_code"))),
        F.col("shard").cast("int").alias("shard"),
        F.expr(f"rank - shard * total DIV {shards}").alias("slot"),
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write one folder per shard, rows in curve order, for pruned reads."""
    assigned.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table in 40 shards of equal row counts."""
    assigned = assign_shards(measure(read_table(spark, folder, "documents")))
    return assigned.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
