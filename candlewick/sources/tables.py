"""Parquet tables read with their declared schemas.

Each table lives at ``<folder>/<name>.parquet``.  Reads are lazy, so Catalyst
prunes columns and pushes filters into the Parquet scan of whatever a job
selects afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def trade_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded trades as delivered to the ingest job, one row per message."""
    return _conform(read_table(spark, folder, "trade_ticks"), schemas.TRADE_TICKS)


def trade_messages(spark: SparkSession, folder: str) -> DataFrame:
    return _conform(read_table(spark, folder, "trade_messages"), schemas.MESSAGES)


def sentiment_messages(spark: SparkSession, folder: str) -> DataFrame:
    return _conform(read_table(spark, folder, "sentiment_messages"), schemas.MESSAGES)


def feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    return _conform(read_table(spark, folder, "feed_messages"), schemas.FEED_MESSAGES)


def topic_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Which offsets of the trade topic each micro-batch read."""
    return _conform(read_table(spark, folder, "topic_batches"), schemas.TOPIC_BATCHES)


def sentiment_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """The symbols that each news message is about."""
    return _conform(read_table(spark, folder, "sentiment_tickers"), schemas.SENTIMENT_TICKERS)


def schema_registry(spark: SparkSession, folder: str) -> DataFrame:
    return _conform(read_table(spark, folder, "schema_registry"), schemas.SCHEMA_REGISTRY)


def stream_table(spark: SparkSession, folder: str, name: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream, whether it is one file or a directory of files.

    Files added to the directory later are picked up.  A file source only
    accepts a single file through a pattern; this one matches the table alone.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{table_path(folder, name)[:-1]}[t]")
