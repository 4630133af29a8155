"""Structured Streaming jobs over tables that grow by appended files.

Each job reads a folder of Parquet files as a stream (files are picked up
once, in arrival order), applies the same model the batch job uses, and
writes with a checkpoint location. The checkpoint records which files were
read and which output was committed, so a job stopped at any point and
started again with the same checkpoint continues where it left off: no input
row is lost and none is written twice.

``run_until_caught_up`` processes everything available and stops, which is
how a scheduled job (or a test) drives a stream; a long-running service
would start the same query with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quarry.functions.columns import as_decimal, percent
from quarry.operators.merge import write_partitions
from quarry.plans import feeds, shop
from quarry.schemas import FORECASTS, ORDER_ITEM_REFUNDS, SHOP_ORDERS, STARGAZERS, WEBSITE_PAGEVIEWS, WEBSITE_SESSIONS


def read_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream under a declared schema.

    Files are taken however old they are: a delayed delivery may carry a modification time
    far behind files that were already read.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, target: str | None = None) -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    handle = query.start(target) if target is not None else query.start()
    handle.awaitTermination()
    if handle.exception() is not None:
        raise handle.exception()


def land_pageviews(spark: SparkSession, source: str, target: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Append staged pageviews (with their day) to the Parquet table at ``target``.

    The file sink commits each micro-batch in its metadata log, so readers of
    ``target`` see every input row exactly once, even across restarts.
    Pageviews whose clock runs behind their neighbours are kept as they are.
    """
    staged = shop.clean_pageviews(read_stream(spark, source, WEBSITE_PAGEVIEWS, max_files_per_trigger))
    run_until_caught_up(staged.writeStream.format("parquet").outputMode("append"), checkpoint, target)


def row_fingerprint(df: DataFrame) -> F.Column:
    """SHA-256 of a row's JSON text: equal exactly when every column is equal."""
    exact = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns]), exact), 256)


def flatten_forecast_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Flatten arriving forecast records, writing each distinct record once.

    A record landed twice (equal in every column) is dropped whenever the
    repeat arrives. The de-duplication state keeps one 32-byte fingerprint
    per distinct record rather than the record itself; records that differ
    in any column, the same slot included, are all kept.
    """
    raw = read_stream(spark, source, FORECASTS, max_files_per_trigger)
    distinct = raw.withColumn("record_fingerprint", row_fingerprint(raw)).dropDuplicates(["record_fingerprint"])
    flat = feeds.flatten_forecast(distinct)
    run_until_caught_up(flat.writeStream.format("parquet").outputMode("append"), checkpoint, target)


def star_activity_stream(spark: SparkSession, source: str, branches: DataFrame, target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Join arriving stars to the branch list as read at start (a stream-static join).

    ``branches`` is the raw branch table. Stars with no branch keep one row
    with NULL branch columns; repeated stars stay repeated.
    """
    stars = feeds.flatten_stars(read_stream(spark, source, STARGAZERS, max_files_per_trigger))
    activity = feeds.star_activity(stars, feeds.flatten_branches(branches))
    run_until_caught_up(activity.writeStream.format("parquet").outputMode("append"), checkpoint, target)


# --- daily sales kept current ----------------------------------------------------------

_FACT_COLUMNS = ["date", "total_sessions", "total_orders", "items_sold", "revenue", "cogs", "margin",
                 "total_refunds", "refund_amount"]


def _facts(sessions: DataFrame, orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """One row per arriving fact, on its own date, with zeros for the other measures."""
    zero_money = F.lit(0).cast("decimal(16,2)")
    zero_margin = F.lit(0).cast("decimal(17,2)")
    s = sessions.select(F.to_date("created_at").alias("date"), F.lit(1).cast("bigint").alias("total_sessions"),
                        F.lit(0).cast("bigint").alias("total_orders"), F.lit(0).cast("bigint").alias("items_sold"),
                        zero_money.alias("revenue"), zero_money.alias("cogs"), zero_margin.alias("margin"),
                        F.lit(0).cast("bigint").alias("total_refunds"), zero_money.alias("refund_amount"))
    o = orders.select(F.to_date("created_at").alias("date"), F.lit(0).cast("bigint").alias("total_sessions"),
                      F.lit(1).cast("bigint").alias("total_orders"),
                      F.col("items_purchased").cast("bigint").alias("items_sold"),
                      F.col("price_usd").cast("decimal(16,2)").alias("revenue"),
                      F.col("cogs_usd").cast("decimal(16,2)").alias("cogs"),
                      (F.col("price_usd") - F.col("cogs_usd")).cast("decimal(17,2)").alias("margin"),
                      F.lit(0).cast("bigint").alias("total_refunds"), zero_money.alias("refund_amount"))
    r = refunds.select(F.to_date("created_at").alias("date"), F.lit(0).cast("bigint").alias("total_sessions"),
                       F.lit(0).cast("bigint").alias("total_orders"), F.lit(0).cast("bigint").alias("items_sold"),
                       zero_money.alias("revenue"), zero_money.alias("cogs"), zero_margin.alias("margin"),
                       F.lit(1).cast("bigint").alias("total_refunds"),
                       F.col("refund_amount_usd").cast("decimal(16,2)").alias("refund_amount"))
    return s.unionByName(o).unionByName(r)


def _daily_rows(totals: DataFrame) -> DataFrame:
    """Daily-sales rows from per-date totals; dates without a session are held back."""
    revenue = F.col("revenue").cast("decimal(16,2)")
    refund_amount = F.col("refund_amount").cast("decimal(16,2)")
    return totals.where(F.col("total_sessions") > 0).select(
        "date", "total_sessions", "total_orders", "items_sold",
        percent(as_decimal("total_orders"), as_decimal("total_sessions")).alias("conversion_rate"),
        revenue.alias("revenue"),
        F.col("cogs").cast("decimal(16,2)").alias("cogs"),
        F.col("margin").cast("decimal(17,2)").alias("margin"),
        "total_refunds",
        refund_amount.alias("refund_amount"),
        (revenue - refund_amount).alias("net_revenue"),
    )


def daily_sales_stream(spark: SparkSession, sessions_source: str, orders_source: str, refunds_source: str,
                       target: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Keep the daily sales table at ``target`` current as facts arrive.

    The three streams are unioned into one stream of dated facts and summed
    per date in the streaming state (one small row per date, kept without a
    watermark, so no arrival is ever too late). The stored table has a
    folder for each date, and each micro-batch replaces the folders of the dates it changed, so
    no other date is read or written and repeating a stopped batch gives the same table. A
    date is written once it has a session; its orders and refunds that came
    earlier are already in its totals by then.
    """
    facts = _facts(read_stream(spark, sessions_source, WEBSITE_SESSIONS, max_files_per_trigger),
                   read_stream(spark, orders_source, SHOP_ORDERS, max_files_per_trigger),
                   read_stream(spark, refunds_source, ORDER_ITEM_REFUNDS, max_files_per_trigger))
    totals = facts.groupBy("date").agg(*[F.sum(c).alias(c) for c in _FACT_COLUMNS[1:]])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_partitions(_daily_rows(batch), target, "date")

    run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def read_daily_sales(spark: SparkSession, target: str) -> DataFrame:
    """The stored daily sales table in its column order."""
    return spark.read.parquet(target).select(*shop.DAILY_SALES_COLUMNS)
