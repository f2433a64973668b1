"""The accepted and dead-letter trade tables."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick import schemas
from candlewick.operators.quality import Check
from candlewick.operators.routing import ROUTED_COLUMNS
from candlewick.operators.trades import POSITION, stamp
from candlewick.sinks.tables import (DAY, append_new, create_folder, finish_rewrites, in_partitions, matching,
                                     read_partitioned, register_table, rewrite_partitions, with_day)


def write_routed(routed: DataFrame, root: str) -> None:
    """Append routed rows to the accepted and dead-letter tables under ``root``.

    Both tables are written by one job: ``root`` is partitioned by destination
    and UTC day of the event time, so ``root/destination=accepted`` and
    ``root/destination=dead_letter`` are the two tables.  Rows whose topic
    position is already stored are skipped, so rerunning a batch adds nothing.
    """
    append_new(_ingested(routed), root, POSITION, ["destination", DAY], schema=ingested_schema(),
               prune_on=DAY, ordered="topic_offset")


def release_dead_letters(spark: SparkSession, root: str, checks: Sequence[Check], report: str) -> DataFrame:
    """Judge each dead-lettered row alone: move those that break no check to the accepted table.

    Returns every row that the dead-letter table held, with the table that holds it now, stored
    in the folder ``report``.  Rows are added to the accepted table, if it lacks them, before they
    leave the other, so a job that was stopped loses and doubles nothing when it runs again.
    """
    create_trades(spark, root)
    schema, parts = ingested_schema(), ["destination", DAY]
    finish_rewrites(spark, root, schema, parts)
    broken = reduce(lambda a, b: a | b, [F.coalesce(c.broken(), F.lit(False)) for c in checks], F.lit(False))
    (read_routed(spark, root).where("destination = 'dead_letter'")
     .withColumn("destination", F.when(broken, F.lit("dead_letter")).otherwise(F.lit("accepted")))
     .write.mode("errorifexists").parquet(report))
    judged = spark.read.parquet(report).select(schema.names)
    released = judged.where("destination = 'accepted'")
    if not released.isEmpty():
        append_new(released, root, POSITION, parts, schema=schema, prune_on=DAY, ordered="topic_offset",
                   within=F.col("destination") == "accepted")
        days = released.select(F.lit("dead_letter").alias("destination"), DAY).distinct()
        left = in_partitions(judged.where("destination = 'dead_letter'"), days, parts)
        rewrite_partitions(left, root, parts, emptied=in_partitions(days, left, parts, "left_anti"))
    return _as_routed(judged)


def replace_batches(routed: DataFrame, batches: DataFrame, root: str) -> None:
    """Let ``routed`` take the place of all stored rows of ``batches`` (column batch_id), in both tables.

    Only days that hold or get rows of these batches are rewritten.
    """
    spark = routed.sparkSession
    create_trades(spark, root)
    schema, parts = ingested_schema(), ["destination", DAY]
    finish_rewrites(spark, root, schema, parts)
    new, stored = _ingested(routed), read_routed(spark, root).select(schema.names)
    held = matching(stored, batches, ["batch_id"]).select(*parts)
    kept = matching(in_partitions(stored, held.union(new.select(*parts)), parts), batches, ["batch_id"], "left_anti")
    rows = kept.union(new)
    rewrite_partitions(rows, root, parts, emptied=in_partitions(held.distinct(), rows, parts, "left_anti"))


def _ingested(routed: DataFrame) -> DataFrame:
    """Routed rows stamped and typed as the tables store them."""
    rows = with_day(stamp(routed.select(*ROUTED_COLUMNS)))
    return rows.select([F.col(f.name).cast(f.dataType) for f in ingested_schema().fields])


def _as_routed(rows: DataFrame) -> DataFrame:
    return rows.select(*ROUTED_COLUMNS).withColumn("topic_partition", F.col("topic_partition").cast("int"))


def stored_trades(spark: SparkSession, root: str) -> DataFrame:
    """The rows of both tables as they were routed, without the ingest stamp."""
    return _as_routed(read_routed(spark, root))


def create_trades(spark: SparkSession, root: str) -> None:
    """Make the folder of the two tables if it is absent."""
    create_folder(spark, root)


def ingested_schema() -> T.StructType:
    return T.StructType(list(schemas.INGESTED.fields)
                        + [T.StructField("destination", T.StringType()),
                           T.StructField(DAY, T.DateType())])


def read_routed(spark: SparkSession, root: str) -> DataFrame:
    return read_partitioned(spark, root, ingested_schema(), ["destination", DAY])

def register_trade_tables(spark: SparkSession, root: str,
                          accepted: str = "raw_zone.market_trades",
                          dead_letter: str = "raw_zone.dead_letter_trades") -> None:
    """Create the accepted and dead-letter catalog tables over ``root`` if absent.

    Both are partitioned by UTC day of the event time; their namespace is
    created too.  Call ``refresh_table`` after writes to see new partitions.
    """
    schema = T.StructType(list(schemas.INGESTED.fields) + [T.StructField(DAY, T.DateType())])
    for name, destination in ((accepted, "accepted"), (dead_letter, "dead_letter")):
        register_table(spark, name, schema, [DAY], f"{root.rstrip('/')}/destination={destination}")
