"""Topics: a Kafka topic when a broker is configured, else a folder of messages.

A message folder holds Parquet files with ``topic_partition``,
``topic_offset``, ``broker_time`` and ``value``; it can be read in batch or
as a file stream, which is how the jobs run without a broker.  With a broker,
the same functions read and write through Spark's Kafka source and sink
(the spark-sql-kafka package must be on the classpath).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.sinks.tables import create_folder, path_exists

HELD = "topic_partition int, _held long"


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(F.col("partition").alias("topic_partition"),
                     F.col("offset").alias("topic_offset"),
                     F.col("timestamp").alias("broker_time"), "value")


def read_topic(spark: SparkSession, path: str | None = None, *, servers: str | None = None,
               topic: str | None = None, starting: str = "earliest") -> DataFrame:
    """All messages currently on a topic (batch read)."""
    if servers:
        return _from_kafka(spark.read.format("kafka")
                           .option("kafka.bootstrap.servers", servers)
                           .option("subscribe", topic).option("startingOffsets", starting).load())
    return spark.read.parquet(path)


def _held_at_first_start(spark: SparkSession, path: str, positions: str) -> DataFrame:
    """The highest offset that each partition of a message folder held when a job first asked.

    It is stored in the folder ``positions``, one row for each partition, so a job that stops before
    its first message still goes on from there.
    """
    if not path_exists(spark, f"{positions}/_SUCCESS"):
        create_folder(spark, path)
        (spark.read.schema(schemas.MESSAGES).parquet(path)
         .groupBy("topic_partition").agg(F.max("topic_offset").alias("_held")).write.mode("overwrite").parquet(positions))
    return spark.read.schema(HELD).parquet(positions)


def stream_topic(spark: SparkSession, path: str | None = None, *, servers: str | None = None,
                 topic: str | None = None, starting: str = "earliest",
                 max_files_per_trigger: int | None = None,
                 max_offsets_per_trigger: int | None = None,
                 positions: str | None = None) -> DataFrame:
    """Messages as they arrive (streaming read), from the earliest or latest offsets.

    A restart resumes from the checkpoint either way.  To read a message folder
    from its latest offsets, name a folder ``positions``, one for each job, where
    the offsets of the first start are kept.
    """
    if servers:
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                  .option("subscribe", topic).option("startingOffsets", starting))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return _from_kafka(reader.load())
    if starting not in ("earliest", "latest") or (starting == "latest" and not positions):
        raise ValueError("a message folder is read from 'earliest', or from 'latest' with a folder for positions")
    reader = spark.readStream.schema(schemas.MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    messages = reader.parquet(path)
    if starting == "earliest":
        return messages
    return (messages.join(_held_at_first_start(spark, path, positions), "topic_partition", "left")
            .where(F.col("_held").isNull() | (F.col("topic_offset") > F.col("_held"))).drop("_held"))


def write_topic(messages: DataFrame, path: str | None = None, *, servers: str | None = None,
                topic: str | None = None) -> None:
    """Append messages (unkeyed) to a topic.

    A message folder keeps the position columns the producer supplies (for
    example the source's ``topic_partition``/``topic_offset``) and stamps
    ``broker_time`` when absent; Kafka assigns its own positions.
    """
    if servers:
        (messages.select("value").write.format("kafka")
         .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
        return
    out = messages
    if "broker_time" not in out.columns:
        out = out.withColumn("broker_time", F.current_timestamp())
    out.write.mode("append").parquet(path)
