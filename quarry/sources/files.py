"""Loading raw tables from CSV exports and JSON payload files.

CSV: the shop's database exports one header row, comma separators, ``"``
quoting with doubled quotes inside, NULL as an empty unquoted field and an
empty string as ``""``. Columns are bound by position under the declared
schema (the header names are not trusted), and a malformed line fails the
load instead of being dropped.

JSON: API payloads keep their nesting. A nested field that some producers
send as JSON-encoded text instead of an object (the forecast's day part) is
read as text and parsed, so both spellings land as the same struct. Lines
that are not JSON are set aside in a quarantine table instead of failing the
load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import checkpoint_root
from quarry.sources.records import read_records
from quarry.sources.store import publish_table

#: CSV dialect of the shop exports, shared by reading and writing.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

#: Stands for NULL while parsing. The parser hands it back for an unquoted
#: empty field, while a quoted ``""`` stays an empty string; no real value
#: can equal it, since it holds control characters the exports never write.
_NULL_MARK = "\u0000null\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read a CSV export under ``schema``, binding columns by position; malformed lines raise.

    An unquoted empty field is NULL and a quoted ``""`` an empty string. Large files are read by many tasks, split
    at ``spark.sql.files.maxPartitionBytes``. ``multi_line`` lets quoted fields hold line breaks; exports known to hold none load
    faster without it, since their quotes need no counting.
    """
    options = {**CSV_OPTIONS, "nullValue": _NULL_MARK, "emptyValue": "", "mode": "FAILFAST"}
    if not multi_line:
        return spark.read.schema(schema).options(**options).option("enforceSchema", "true").csv(path)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return (read_records(spark, path, CSV_OPTIONS["quote"]).select(F.from_csv("text", fields, options).alias("r")).select("r.*"))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table in the export dialect (the inverse of :func:`read_csv`)."""
    (df.write.mode("overwrite").options(**CSV_OPTIONS)
     .option("nullValue", "").option("emptyValue", '""').csv(path))


def load_csv_tables(spark: SparkSession, folders: dict[str, str], schemas: dict[str, T.StructType],
                    namespace: str, root: str | None = None, multi_line: bool = True) -> dict[str, DataFrame]:
    """Land each CSV folder as a stored table; returns the landed tables by name."""
    return {name: publish_table(read_csv(spark, folder, schemas[name], multi_line), namespace, name, root)
            for name, folder in folders.items()}


CORRUPT = "_corrupt_record"


def _json_schema(schema: T.StructType, text_fields: tuple[str, ...]) -> T.StructType:
    fields = [T.StructField(f.name, T.StringType() if f.name in text_fields else f.dataType, True)
              for f in schema.fields]
    return T.StructType(fields + [T.StructField(CORRUPT, T.StringType(), True)])


def read_json(spark: SparkSession, path: str, schema: T.StructType,
              text_fields: tuple[str, ...] = (), payload: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(parsed rows under ``schema``, rejected lines) of a JSON Lines folder.

    Each line is parsed on its own, so a broken line is kept aside with its
    text while every other line lands. Fields named in ``text_fields`` may
    arrive as objects or as JSON-encoded text; both are parsed into the
    declared struct, and a line whose text cannot be parsed is set aside too.
    Blank lines hold no record and are skipped. ``payload`` names an additional VARIANT column for the whole
    record as it arrived, with the fields that ``schema`` doesn't declare.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
    lines = spark.read.text(path).where(F.trim("value") != "")
    parsed = lines.select(F.from_json("value", _json_schema(schema, text_fields), options).alias("r"), "value")
    nested = {f.name: F.from_json(F.col(f"r.{f.name}"), _json_schema(f.dataType, ()), options)
              for f in schema.fields if f.name in text_fields}
    parsed = parsed.select("r", "value", *[c.alias(f"nested_{name}") for name, c in nested.items()])
    broken = F.col(f"r.{CORRUPT}").isNotNull()
    for name in nested:
        text, struct = F.col(f"r.{name}"), F.col(f"nested_{name}")
        broken |= text.isNotNull() & (F.trim(text) != "null") & (struct.isNull() | struct[CORRUPT].isNotNull())
    checkpoint_root(spark)
    parsed = parsed.withColumn("broken", F.coalesce(broken, F.lit(False))).checkpoint()  # parsed once, then split
    good = parsed.where(~F.col("broken")).select(*[
        (F.col(f"nested_{f.name}").dropFields(CORRUPT) if f.name in text_fields else F.col(f"r.{f.name}")).alias(f.name)
        for f in schema.fields], *([F.try_parse_json("value").alias(payload)] if payload else []))
    return good, parsed.where("broken").select(F.col("value").alias("line"))


#: Feed fields that producers may send as JSON text instead of an object.
FEED_TEXT_FIELDS = {"forecasts": ("sys",), "stargazers": (), "branches": ()}


def land_json_tables(spark: SparkSession, folders: dict[str, str], schemas: dict[str, T.StructType],
                     namespace: str, root: str | None = None) -> DataFrame:
    """Land JSON payload folders as stored tables, quarantining unparsable lines.

    Returns one row per table: table_name, rows_landed, rows_rejected. The
    landed tables are ``<namespace>.<table>`` and the rejected lines
    ``<namespace>.<table>_rejected``.
    """
    counts = []
    for name, folder in folders.items():
        parsed, rejected = read_json(spark, folder, schemas[name], FEED_TEXT_FIELDS.get(name, ()))
        landed = publish_table(parsed, namespace, name, root)
        quarantined = publish_table(rejected, namespace, f"{name}_rejected", root)
        counts.append((name, landed.count(), quarantined.count()))
    return spark.createDataFrame(counts, "table_name string, rows_landed bigint, rows_rejected bigint")
