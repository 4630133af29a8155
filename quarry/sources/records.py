"""Records of delimited text files whose quoted fields may hold line breaks, read by as many tasks as a file has parts.

A line break ends a record only outside quotes, and whether a place lies inside quotes depends on all quotes before it. So the
quotes of each part of a file are counted first; their sums, in the order of the parts, tell how each part begins. Then every task joins the lines
of its own part into records. Only records that cross from one part into the next are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PIECES = "file string, start long, opens boolean, text string"


def _pieces(inside_quotes: set[tuple[str, int]], quote: str, header: bool):
    """Task function: lines to records. ``opens`` is null for whole records, else it tells first pieces from later ones."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, lines, inside, later, skip = None, [], False, False, False
        rows: list[tuple] = []
        for batch in batches:
            for file, start, line in zip(*(batch.column(c).to_pylist() for c in ("file", "start", "value"))):
                if (file, start) != part:
                    if lines:
                        rows.append((*part, not later, "\n".join(lines)))
                    part, lines = (file, start), []
                    inside = later = part in inside_quotes
                    skip = header and start == 0
                lines.append(line)
                if line.count(quote) % 2:
                    inside = not inside
                if not inside:
                    text = "\n".join(lines)
                    if skip:
                        skip = False
                    elif later or text.strip("\r"):
                        rows.append((file, start, False if later else None, text))
                    lines, later = [], False
            yield _batch(rows)
            rows = []
        if lines:
            rows.append((*part, not later, "\n".join(lines)))
        yield _batch(rows)
    return join


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    return pa.record_batch([pa.array(v, t) for v, t in zip(columns, (pa.string(), pa.int64(), pa.bool_(), pa.string()))],
                           names=["file", "start", "opens", "text"])


def read_records(spark: SparkSession, path: str, quote: str = '"', header: bool = True) -> DataFrame:
    """Each record of the text files at ``path`` as one row, ``text``, line breaks inside quotes included.

    A quote inside a quoted field is written twice. Blank lines between records are skipped, and so is each file's first
    record if ``header`` is set.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit(quote), F.lit("")))
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    inside = (lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes")).withColumn("before", before)
              .where(F.col("before") % 2 == 1).select("file", "start").collect())  # only parts that begin inside a quoted field
    pieces = lines.mapInArrow(_pieces({(r["file"], r["start"]) for r in inside}, quote, header), _PIECES)
    whole = pieces.where(F.col("opens").isNull()).select("text")
    if inside:
        in_file = Window.partitionBy("file").orderBy("start", F.col("opens")).rowsBetween(Window.unboundedPreceding, 0)
        crossing = (pieces.where(F.col("opens").isNotNull()).withColumn("record", F.count_if("opens").over(in_file))
                    .groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("start", "text"))).alias("pieces"))
                    .select(F.array_join("pieces.text", "\n").alias("text")))
        whole = whole.union(crossing)
    return whole.select(F.regexp_replace("text", "\r$", "").alias("text"))
