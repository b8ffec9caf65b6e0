"""Avro archive: unions in the files, and maps in the order of the data."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import functions as F

from encore import schemas
from encore.session import scratch_dir
from encore.sources import avro


def test_unions_and_key_order(spark):
    # Made-up records; only the maps matter here.  Python's dicts lose their order
    # on the way to Spark, so entries go in and come out as arrays.
    entries = [
        [("city", ("Ürgüp", None, None)), ("firstName", ("Ada", None, None)), ("registration", (None, 7, None))],
        [("lon", (None, None, 1.5)), ("zz", None), ("aa", ("x", None, None))],
        [],
        None,
    ]
    value = schemas.DETAIL_VALUE.simpleString()
    table = spark.createDataFrame(list(enumerate(entries)), f"ts long, entries array<struct<key:string,value:{value}>>")
    rows = table.coalesce(1).select([
        F.map_from_entries("entries").alias(f.name) if f.name == "userDetails"
        else F.col("ts") if f.name == "ts" else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schemas.NESTED_SCHEMA])
    path = scratch_dir(spark, "t-avro-order")
    avro.write_archive(rows, path)
    back = avro.read_archive(spark, path)
    assert back.dtypes == rows.dtypes
    found = back.orderBy("ts").select(F.map_entries("userDetails").alias("e")).collect()
    assert [None if r.e is None else [(k, v and tuple(v)) for k, v in r.e] for r in found] == entries

    data = next(Path(path.removeprefix("file:")).glob("*.avro")).read_bytes()
    begin = data.index(b'{"type":"record"')
    schema, _ = json.JSONDecoder().raw_decode(data[begin:].decode("utf-8", "replace"))
    details = next(f for f in schema["fields"] if f["name"] == "userDetails")
    assert details["type"][1]["values"] == ["null", "string", "long", "double"]
