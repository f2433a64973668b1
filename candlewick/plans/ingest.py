"""Validated ingest of delivered trades: filter, audit per batch, route, append.

A micro-batch is the unit that passes or fails the audit: the ingest filter
keeps rows with a positive price, a positive size and a ticker; the check
suite then looks at every kept row, and one broken check sends the whole
batch to the dead-letter table.  Rows the filter drops reach neither table.

``trade_ticks`` holds the delivered batches; a batch replayed after a restart
repeats its rows exactly, so rows are first reduced to one per topic position.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import quality as Q
from candlewick.operators.routing import AUDIT_NAMES, route_batches
from candlewick.operators.routing import kept_trades as _kept
from candlewick.operators.trades import distinct_deliveries, is_valid_trade, stamp
from candlewick.operators.trades import rejected_trades as reject
from candlewick.session import run_dir
from candlewick.sinks.tables import DAY, append_new, with_day
from candlewick.sinks.trades import create_trades, stored_trades, write_routed
from candlewick.sources.tables import trade_ticks


def valid_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct deliveries that pass the ingest filter."""
    return _kept(trade_ticks(spark, folder))


def rejected_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct deliveries the ingest filter drops, with the first failed condition."""
    return distinct_deliveries(reject(trade_ticks(spark, folder))
                               .select("batch_id", "topic_partition", "topic_offset", "reason"))


def check_price_range(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: kept trades and those priced outside [0.00001, 1000000]."""
    return Q.check_counts(valid_trades(spark, folder), Q.price_range())


def check_allowed_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: kept trades and those whose ticker is not BTCUSDT or ETHUSDT."""
    return Q.check_counts(valid_trades(spark, folder), Q.allowed_values())


def deliveries(ticks: DataFrame) -> DataFrame:
    """One row per topic position with the number of copies delivered.

    Copies are identical rows, so grouping by the whole row counts them with
    a hash aggregate that merges copies map-side.
    """
    return ticks.groupBy(*ticks.columns).agg(F.count(F.lit(1)).alias("copies"))


def audit_batches(ticks: DataFrame, checks: Sequence[Q.Check]) -> DataFrame:
    """Verdict per delivered batch, including batches the filter empties."""
    return Q.audit(distinct_deliveries(ticks), checks, "batch_id",
                   counted=F.coalesce(is_valid_trade(), F.lit(False)), names=AUDIT_NAMES)


def batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Pass or fail per batch under the trade suite."""
    return (audit_batches(trade_ticks(spark, folder), Q.default_suite())
            .select("batch_id", "n_rows", "price_violations", "ticker_violations", "success"))


def batch_audit_empty_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The audit with no checks attached: every batch passes."""
    return audit_batches(trade_ticks(spark, folder), []).select("batch_id", "n_rows", "success")


def batch_counts(ticks: DataFrame, checks: Sequence[Q.Check]) -> DataFrame:
    """Per batch: delivered, distinct, dropped and kept rows, and kept rows that break a check."""
    valid = F.coalesce(is_valid_trade(), F.lit(False))
    broken = F.lit(False)
    for check in checks:
        broken = broken | F.coalesce(check.broken(), F.lit(False))
    return deliveries(ticks).groupBy("batch_id").agg(
        F.sum("copies").alias("delivered"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(~valid).alias("dropped"),
        F.count_if(valid).alias("kept"),
        F.count_if(valid & broken).alias("violations"))


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each batch: delivered, distinct, dropped and kept rows, and where they went."""
    counts = batch_counts(trade_ticks(spark, folder), Q.default_suite())
    destination = (F.when(F.col("kept") == 0, F.lit(None).cast("string"))
                   .when(F.col("violations") == 0, F.lit("accepted"))
                   .otherwise(F.lit("dead_letter")))
    return counts.select("batch_id", "delivered", "distinct_rows", "dropped", "kept",
                         destination.alias("destination"))


def check_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept trade that breaks a check, once per broken check."""
    return (Q.broken_checks(valid_trades(spark, folder), Q.default_suite())
            .select("topic_partition", "topic_offset", "check_name", "batch_id", "ticker", "price"))


def ticker_violation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker spellings failing the allowed-values check, with how many batches they hit."""
    check = Q.allowed_values()
    return (valid_trades(spark, folder).where(check.broken())
            .groupBy("ticker").agg(F.count(F.lit(1)).alias("n_rows"),
                                   F.countDistinct("batch_id").alias("batches")))


def ingest_delivered(ticks: DataFrame, checks: Sequence[Q.Check], root: str) -> DataFrame:
    """Ingest delivered batches into the tables under ``root`` and return all rows stored there.

    ``root/trades`` holds the accepted and dead-letter tables, ``root/batch_counts`` one row of
    counts for each batch.  Both are created if absent.  What an earlier run stored stays as it
    is, so a job that stopped half-way, or runs again over the same batches, adds only what lacks.
    """
    spark = ticks.sparkSession
    create_trades(spark, f"{root}/trades")
    write_routed(route_batches(ticks, checks), f"{root}/trades")
    append_new(batch_counts(ticks, checks), f"{root}/batch_counts", ["batch_id"], [], ordered="batch_id")
    return stored_trades(spark, f"{root}/trades")


def trade_ingest_batches(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Ingest every delivered batch under the trade suite into ``root``, by default a new folder."""
    return ingest_delivered(trade_ticks(spark, folder), Q.default_suite(),
                            root or run_dir(spark, "trade_ingest_batches"))


def ingest_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest with an empty suite: every kept row is accepted."""
    return ingest_delivered(trade_ticks(spark, folder), [], run_dir(spark, "ingest_as_written"))


def ingest_daily_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written per table and UTC day partition."""
    return (with_day(route_batches(trade_ticks(spark, folder), Q.default_suite()))
            .groupBy("destination", DAY).agg(F.count(F.lit(1)).alias("n_rows")))


def ingest_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Kept trades stamped with the time the batch was processed."""
    return stamp(valid_trades(spark, folder))
