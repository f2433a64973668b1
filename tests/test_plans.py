"""Plan shape checks: the properties the jobs rely on at scale."""

import pytest
from pyspark.sql import functions as F

from candlewick.operators.quality import default_suite
from candlewick.operators.routing import route_batches
from candlewick.plans import candles as CP
from candlewick.plans import ingest as IP
from candlewick.plans import messages as MP
from candlewick.sinks import tables
from candlewick.sinks.tables import in_partitions
from candlewick.sources.tables import trade_ticks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [CP.ohlcv_sliding, CP.ohlcv_tumbling, CP.ohlcv_five_minute,
                                 CP.candles_closed_final, IP.batch_audit, IP.ingest_counts,
                                 IP.check_price_range, MP.trade_encode, MP.wire_roundtrip])
def test_reductions_are_hash_aggregates(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "HashAggregate" in plan
    assert "SortAggregate" not in plan


def test_candle_scan_reads_only_the_columns_it_needs(spark, sf_small):
    plan = _plan(CP.ohlcv_sliding(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    for unused in ("arrival_time", "exchange", "batch_id"):
        assert unused not in scan
    assert "IsNotNull(timestamp)" in plan


def test_no_explicit_broadcast_of_derived_tables(spark, sf_small):
    # Verdict and watermark tables are joined without hints; adaptive execution
    # decides at run time from their measured size.
    ticks = trade_ticks(spark, sf_small)
    for df in (route_batches(ticks, default_suite()), CP.replayed_candles(ticks), CP.late_trade_drops(spark, sf_small)):
        assert "broadcast" not in df._jdf.queryExecution().logical().toString().lower()


def test_windows_are_formed_after_the_last_shuffle(spark, sf_small):
    """Each pane is shuffled to its windows once, not once for each window."""
    plan = _plan(CP.ohlcv_sliding(spark, sf_small))
    assert 0 < plan.index("Generate explode(sequence(") < plan.index("Exchange")


def test_rows_stay_where_they_are_when_matched_by_partition(spark):
    rows = spark.range(0, 800, 1, 8).select("id", F.when(F.col("id") % 100 > 0, "monday").alias("day"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = in_partitions(rows, rows, ["day"]).groupBy(F.spark_partition_id()).count().collect()
        assert [r["count"] for r in found] == [100] * 8
        assert in_partitions(rows, rows.where("day is null"), ["day"], "left_anti").count() == 792
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_a_rewrite_gathers_rows_by_partition_once(spark, tmp_path, monkeypatch):
    gathered = []
    clustered = tables.clustered
    monkeypatch.setattr(tables, "clustered", lambda *a: gathered.append(a) or clustered(*a))
    rows = spark.range(30).select("id", (F.col("id") % 3).cast("string").alias("part"))
    tables.rewrite_partitions(rows, f"{tmp_path}/table", ["part"])
    assert len(gathered) == 1
    assert sorted(map(tuple, spark.read.schema(rows.schema).parquet(f"{tmp_path}/table").collect())) == sorted(map(tuple, rows.collect()))
