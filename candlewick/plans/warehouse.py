"""The catalog's raw and cleaned zones, built and filled from delivered trades."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.quality import default_suite
from candlewick.plans.candles import replayed_candles
from candlewick.plans.ingest import ingest_delivered
from candlewick.session import run_dir
from candlewick.sinks.candles import append_candles, register_candle_table
from candlewick.sinks.tables import DAY, create_folder, refresh_table, table_location
from candlewick.sinks.trades import register_trade_tables
from candlewick.sources.tables import trade_ticks

ACCEPTED, DEAD_LETTER, CANDLES = TABLES = [
    "raw_zone.market_trades", "raw_zone.dead_letter_trades", "cleaned_zone.market_candles"]
COUNTED = {ACCEPTED: "size", DEAD_LETTER: "size", CANDLES: "volume"}


def warehouse_build(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Create the zones and their three tables if absent, fill them, and list what each day holds.

    New tables lie under ``root``, by default a new folder; existing ones stay where they are and
    get only the rows that they lack, so a second run on the same trades changes nothing.
    """
    root = root or run_dir(spark, "warehouse")
    for destination in ("accepted", "dead_letter"):
        create_folder(spark, f"{root}/trades/destination={destination}")
    create_folder(spark, f"{root}/market_candles")
    register_trade_tables(spark, f"{root}/trades", ACCEPTED, DEAD_LETTER)
    register_candle_table(spark, f"{root}/market_candles", CANDLES)
    ticks = trade_ticks(spark, folder)
    ingest_delivered(ticks, default_suite(), table_location(spark, ACCEPTED).rsplit("/", 2)[0])
    append_candles(replayed_candles(ticks), table_location(spark, CANDLES))
    for name in TABLES:
        refresh_table(spark, name)
    return reduce(DataFrame.union, [_days(spark, name) for name in TABLES])


def _days(spark: SparkSession, name: str) -> DataFrame:
    """Rows, tickers and volume of each day of a catalog table."""
    return (spark.table(name).groupBy(DAY)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("ticker").alias("tickers"),
                 F.sum(F.col(COUNTED[name]).cast("decimal(19,0)")).try_cast("long").alias("volume"))
            .select(F.lit(name).alias("table_name"), DAY, "n_rows", "tickers", "volume"))
