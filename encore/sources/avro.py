"""Avro container files for the nested record archive.

The bulk form of a per-record Avro codec: nullable fields are unions with
null, the detail maps are maps of a ``[string, long, double]`` union and the
song is a record.  The folder reads back with the declared schema.

Spark's Avro writer keeps map entries in a hash map, so their order in the
files is not the row's.  Each record therefore carries the key order of its
maps in extra fields, which other readers can leave out.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas

# The data source class name works whether or not the short name ``avro`` is
# registered on the classpath.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
KEY_ORDER = "_key_order"
PLAIN_TYPES = {"string": "string", "bigint": "long", "int": "int", "double": "double", "boolean": "boolean"}


def nullable_type(kind: T.DataType, name: str) -> list:
    """The Avro union of null and ``kind``; ``name`` names its record.

    A struct of ``member0``, ``member1`` and so on is how Spark shows a union
    of several types, and becomes one again.
    """
    if isinstance(kind, T.MapType):
        return ["null", {"type": "map", "values": nullable_type(kind.valueType, name)}]
    if isinstance(kind, T.ArrayType):
        return ["null", {"type": "array", "items": nullable_type(kind.elementType, name)}]
    if isinstance(kind, T.StructType):
        if kind.names == [f"member{i}" for i in range(len(kind))]:
            return ["null", *[nullable_type(f.dataType, f"{name}_{f.name}")[1] for f in kind]]
        return ["null", record_type(kind, name)]
    return ["null", PLAIN_TYPES[kind.simpleString()]]


def record_type(schema: T.StructType, name: str = "event") -> dict:
    """The Avro record of a schema, every field nullable."""
    fields = [{"name": f.name, "type": nullable_type(f.dataType, f"{name}_{f.name}")} for f in schema]
    return {"type": "record", "name": name, "fields": fields}


def _maps(schema: T.StructType) -> list[str]:
    return [f.name for f in schema if isinstance(f.dataType, T.MapType)]


def write_archive(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write records as Avro files, with the key order of their maps."""
    df = df.select("*", *[F.map_keys(c).alias(c + KEY_ORDER) for c in _maps(df.schema)])
    df.write.format(AVRO_FORMAT).option("avroSchema", json.dumps(record_type(df.schema))).mode(mode).save(path)


def _read(reader, path: str, schema: T.StructType | None) -> DataFrame:
    """Records with their maps in the order written; files without it keep the file's."""
    schema = schema or schemas.NESTED_SCHEMA
    maps = _maps(schema)
    orders = [T.StructField(c + KEY_ORDER, T.ArrayType(T.StringType())) for c in maps]
    df = reader.format(AVRO_FORMAT).schema(T.StructType([*schema.fields, *orders])).load(path)

    def restored(c: str):
        keys = F.col(c + KEY_ORDER)
        ordered = F.map_from_arrays(keys, F.transform(keys, lambda k: F.col(c)[k]))
        return F.when(keys.isNull(), F.col(c)).otherwise(ordered).alias(c)

    return df.select(*[restored(c) if c in maps else F.col(c) for c in schema.names])


def read_archive(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    return _read(spark.read, path, schema)


def read_archive_stream(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    return _read(spark.readStream, path, schema)
