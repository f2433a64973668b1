"""The candle table: partitioned by UTC day of window start and ticker."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick import schemas
from candlewick.functions.time import MICROS
from candlewick.sinks.tables import (DAY, MANY, TICKER_PART, append_new, clustered, create_folder, finish_rewrites, in_partitions,
                                     matching, read_partitioned, register_table, replace_partitions, rewrite_partitions, with_day,
                                     with_ticker_part)

LAST_OVERLAP = 50 * MICROS["second"]  # how far a day's last one-minute window reaches into the next day

PARTITIONS = [DAY, TICKER_PART]
KEY = ["window_start", "ticker"]
VALUES = ["open", "high", "low", "close", "volume"]
# Marks a candle written while its window could still get trades.
STORED = T.StructType([*schemas.CANDLE.fields, T.StructField("unfinished", T.BooleanType()),
                       T.StructField(DAY, T.DateType()), T.StructField(TICKER_PART, T.StringType())])


def _stored_form(candles: DataFrame, watermark: Column | None = None) -> DataFrame:
    """Candles with the partition columns; unfinished where their window ends after ``watermark``."""
    unfinished = F.lit(False) if watermark is None else F.coalesce(F.col("window_end") > watermark, F.lit(True))
    return with_ticker_part(with_day(candles.select(*schemas.CANDLE_COLUMNS, unfinished.alias("unfinished")), "window_start"))


def _stored(spark: SparkSession, path: str) -> DataFrame:
    finish_rewrites(spark, path, STORED, PARTITIONS)
    return read_partitioned(spark, path, STORED, PARTITIONS).select(STORED.names)


def write_candles(candles: DataFrame, path: str, watermark: Column | None = None) -> None:
    """Write candles partitioned by UTC day of window start and ticker,
    replacing only the partitions covered.

    Windows that end after ``watermark`` (an instant) can still change, so their
    candles give way to those that the stream emits when it closes them.
    Rows are clustered on their partition, which holds at most one candle per
    slide: free of skew, and one file each.
    """
    replace_partitions(clustered(_stored_form(candles, watermark), PARTITIONS, MANY), path, PARTITIONS)


def append_candles(candles: DataFrame, path: str) -> None:
    """Add closed candles that the table lacks or holds unfinished; a repeated micro-batch adds nothing.

    Streams, backfills and corrections write plain partitions, so they can share one table.
    """
    append_new(_stored_form(candles), path, KEY, PARTITIONS, schema=STORED, prune_on=DAY,
               ordered="window_start", replaceable="unfinished", small=True)


def correct_candles(candles: DataFrame, path: str, report: str) -> DataFrame:
    """Make the table hold these closed candles, rewriting only partitions with a difference.

    Returns the candles added or corrected with the values held before, stored in the folder
    ``report``.  Candles of other windows, such as open ones, stay as they are.
    """
    spark = candles.sparkSession
    create_folder(spark, path)
    old = _stored(spark, path).select(*[F.col(c).alias(f"old_{c}") for c in KEY + VALUES], F.lit(True).alias("held"))
    same_key = F.col("window_start").eqNullSafe(F.col("old_window_start")) & F.col("ticker").eqNullSafe(F.col("old_ticker"))
    differs = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in VALUES])
    (candles.join(old, same_key, "left").where(F.col("held").isNull() | differs)
     .select("window_start", "window_end", "ticker",
             F.when(F.col("held"), F.lit("corrected")).otherwise(F.lit("added")).alias("change"), *VALUES, *[f"old_{c}" for c in VALUES])
     .write.mode("errorifexists").parquet(report))
    changes = spark.read.parquet(report)
    if not changes.isEmpty():
        new = _stored_form(changes)
        kept = matching(in_partitions(_stored(spark, path), new, PARTITIONS), new, KEY, "left_anti")
        rewrite_partitions(kept.union(new.select(STORED.names)), path, PARTITIONS, small=True)
    return changes


def compact_candles(spark: SparkSession, path: str, watermark: Column) -> DataFrame:
    """Merge the files of each partition of the days that ``watermark`` has closed.

    A day is closed when its last window, which starts 10 seconds before midnight, has ended.
    Returns one row for each day: day, candles, closed, files_before and files_after.
    """
    def files() -> DataFrame:
        return (_stored(spark, path).select("*", F.col("_metadata.file_path").alias("file"))
                .groupBy(*PARTITIONS).agg(F.count(F.lit(1)).alias("candles"), F.countDistinct("file").alias("files")))

    last_end = F.timestamp_micros((F.unix_date(DAY).cast("long") + 1) * MICROS["day"] + LAST_OVERLAP)
    closed = F.coalesce(last_end <= watermark, F.lit(False))
    # The counts before are kept on the driver's side: one row for each day.
    before = spark.createDataFrame(
        files().groupBy(DAY).agg(F.sum("candles").alias("candles"), F.sum("files").alias("files_before")).collect(),
        f"{DAY} date, candles long, files_before long")
    split = files().where(closed & (F.col("files") > 1))
    if not split.isEmpty():
        rewrite_partitions(in_partitions(_stored(spark, path), split, PARTITIONS), path, PARTITIONS, small=True)
    after = files().groupBy(DAY).agg(F.sum("files").alias("files_after"))
    return before.join(after, DAY).select(DAY, "candles", closed.alias("closed"), "files_before", "files_after")


def create_candles(spark: SparkSession, path: str) -> None:
    """Make the table's folder if it is absent."""
    create_folder(spark, path)


def register_candle_table(spark: SparkSession, path: str,
                          name: str = "cleaned_zone.market_candles") -> None:
    """Create the candle catalog table over ``path`` if absent, partitioned by day and ticker."""
    register_table(spark, name, STORED, PARTITIONS, path)


def read_candles(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, path).select(*schemas.CANDLE_COLUMNS)
