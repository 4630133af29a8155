"""Fields that payloads hold but no schema declares: what they are, where they stand and how many records have them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import checkpoint_root


def declared_paths(schema: T.DataType, path: str = "") -> dict[str, bool]:
    """Every path of a schema, and whether it may hold fields or elements of its own; ``[]`` stands for an array's elements."""
    if isinstance(schema, T.StructType):
        inner = [(f"{path}.{f.name}" if path else f.name, f.dataType) for f in schema.fields]
    elif isinstance(schema, T.ArrayType):
        inner = [(f"{path}[]", schema.elementType)]
    else:
        return {}
    found = {}
    for name, kind in inner:
        found |= {name: isinstance(kind, (T.StructType, T.ArrayType))} | declared_paths(kind, name)
    return found


def undeclared_fields(records: DataFrame, schema: T.StructType, key: str = "record", payload: str = "payload") -> DataFrame:
    """One row per undeclared path and JSON type: path, json_type and records (how many have it).

    ``records`` holds a unique key and the whole payload as VARIANT. Payloads are opened level by level, all records at once;
    only undeclared values and declared objects and arrays go on to the next level, so there are as many passes as levels.
    """
    spark, declared = records.sparkSession, declared_paths(schema)
    settled = [path for path, nested in declared.items() if not nested]
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    json_type = (F.when(kind == "OBJECT", "object").when(kind == "ARRAY", "array").when(kind == "STRING", "text")
                 .when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null").otherwise("number"))
    checkpoint_root(spark)
    level = records.select(F.col(key).alias("record"), F.lit("").alias("path"), F.col(payload).alias("value"))
    found = []
    while True:
        inner = spark.sql("SELECT record, CASE WHEN v.key IS NULL THEN concat(path, '[]') WHEN path = '' THEN v.key ELSE concat(path, '.', v.key) END AS path, "
                          "v.value FROM {level} AS l, LATERAL variant_explode(l.value) AS v", level=level)
        opened = inner.where(~F.col("path").isin(settled)).withColumn("json_type", json_type).checkpoint()
        found.append(opened.where(~F.col("path").isin(list(declared))).select("record", "path", "json_type"))
        level = opened.where(F.col("json_type").isin("object", "array")).select("record", "path", "value")
        if level.isEmpty():
            break
    return reduce(DataFrame.union, found).groupBy("path", "json_type").agg(F.count_distinct("record").alias("records"))
