"""Partitioned Parquet tables with idempotent writes.

Tables are addressed by path (a data-lake folder); ``register_table`` adds a
catalog name over a path for SQL users.  Three write disciplines keep reruns
harmless:

* ``replace_partitions`` overwrites exactly the partitions the new data
  covers (dynamic partition overwrite), for tables rebuilt from scratch such
  as a candle backfill;
* ``append_new`` appends only rows whose key the table does not hold yet,
  for append-only tables such as the accepted and dead-letter trades, so a
  replayed batch adds nothing;
* ``rewrite_partitions`` corrects, merges or empties partitions of a table in
  use.  The new rows are stored beside the table before any old file goes, and
  ``finish_rewrites``, which every writer calls first, completes a rewrite
  that was stopped.
"""

from __future__ import annotations

import uuid
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.time import utc_day

DAY = "day"
TICKER_PART = "ticker_part"
MANY = 1 << 20  # files, where nobody has counted them


def with_day(df: DataFrame, ts: str = "timestamp", column: str = DAY) -> DataFrame:
    """Add the UTC calendar day of ``ts`` as the partition column."""
    return df.withColumn(column, utc_day(ts))


def with_ticker_part(df: DataFrame, ticker: str = "ticker") -> DataFrame:
    """Partition value for a ticker.

    An empty string would land in the same default partition as null, so it
    gets a marker of its own; the exact ticker stays in its data column.
    """
    return df.withColumn(TICKER_PART, F.when(F.col(ticker) == "", F.lit("_empty_"))
                         .otherwise(F.col(ticker)))


def _hadoop_path(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return fs.exists(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in the folder ``path``; none if it is absent."""
    hpath, fs = _hadoop_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder with all it holds; only for folders that the calling job has written itself."""
    hpath, fs = _hadoop_path(spark, path)
    fs.delete(hpath, True)


def _partition_fields(partition_cols: Sequence[str]) -> list[T.StructField]:
    types = {DAY: T.DateType(), TICKER_PART: T.StringType(), "batch_id": T.LongType()}
    return [T.StructField(c, types.get(c, T.StringType())) for c in partition_cols]


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType,
                     partition_cols: Sequence[str] = ()) -> DataFrame:
    """Read a table with its declared types (partition values are not inferred)."""
    full = T.StructType([f for f in schema.fields if f.name not in partition_cols]
                        + _partition_fields(partition_cols))
    return spark.read.schema(full).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Overwrite only the partitions ``df`` covers; a rerun leaves the table unchanged."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def clustered(df: DataFrame, partition_cols: Sequence[str], files: int | None = None) -> DataFrame:
    """Bring the rows of a partition together, so that it gets few files.

    Adaptive execution splits large partitions.  For a table of many small ones, ``files`` tells
    about how many are written: these are spread over tasks, each partition in one of them.
    """
    if files is None:
        return df.hint("rebalance", *partition_cols)
    return df.repartition(min(df.sparkSession.sparkContext.defaultParallelism, 1 + files // 20), *partition_cols)


def _write_parts(df: DataFrame, path: str, partition_cols: Sequence[str], files: int | None = None) -> None:
    clustered(df, partition_cols, files).write.mode("append").partitionBy(*partition_cols).parquet(path)


def create_folder(spark: SparkSession, path: str) -> None:
    """Make the table's folder if it is absent, so that an unused table can be read."""
    hpath, fs = _hadoop_path(spark, path)
    fs.mkdirs(hpath)


def _same(a: Sequence[Column], b: Sequence[Column]) -> Column:
    return reduce(lambda x, y: x & y, [x.eqNullSafe(y) for x, y in zip(a, b)])


def matching(rows: DataFrame, others: DataFrame, columns: Sequence[str], how: str = "left_semi") -> DataFrame:
    """Rows whose ``columns`` equal those of some row of ``others`` (with ``left_anti``: of none); null equals null."""
    keys = others.select([F.col(c).alias(f"_other_{c}") for c in columns])
    return rows.join(keys, _same([F.col(c) for c in columns], [F.col(f"_other_{c}") for c in columns]), how)


def in_partitions(rows: DataFrame, others: DataFrame, partition_cols: Sequence[str], how: str = "left_semi") -> DataFrame:
    """Rows in partitions that ``others`` has rows in (with ``left_anti``: in other partitions).

    The list of partitions goes to all tasks, so no partition is gathered in one of them.
    """
    return matching(rows, F.broadcast(others.select(*partition_cols).distinct()), partition_cols, how)


def append_new(df: DataFrame, path: str, key: Sequence[str], partition_cols: Sequence[str],
               schema: T.StructType | None = None, prune_on: str | None = None,
               ordered: str | None = None, replaceable: str | None = None,
               within: Column | None = None, small: bool = False) -> None:
    """Append the rows of ``df`` whose key is not in the table yet.

    Only stored rows that can match are read back for the key check: those in
    partitions with a ``prune_on`` value of ``df``, and within its range of the
    key column ``ordered``, which the files' statistics rule out for most files.
    So a micro-batch costs the same however much the table holds.  ``within``
    limits the check to a part of the table.  A stored row whose boolean column
    ``replaceable`` is true gives way to the new row with its key.  ``small`` is for
    tables whose partitions are many and small.
    """
    spark = df.sparkSession
    if not path_exists(spark, path):
        _write_parts(df, path, partition_cols)
        return
    finish_rewrites(spark, path, schema or df.schema, partition_cols)
    # The new rows are read several times (bounds, key check, write), so keep them.
    df = df.persist()
    found = None
    try:
        bounds = df.agg(F.count(F.lit(1)), *[F.collect_set(c) for c in [prune_on] if c],
                        *[f(c) for c in [ordered] if c for f in (F.min, F.max)]).first()
        if not bounds[0]:
            return
        files = bounds[0] if small else None
        stored = read_partitioned(spark, path, schema or df.schema, partition_cols)
        if within is not None:
            stored = stored.where(within)
        if prune_on:
            stored = stored.where(F.col(prune_on).isNull() | F.col(prune_on).isin(bounds[1]))
        old = stored
        if ordered:
            old = old.where(F.col(ordered).isNull() | F.col(ordered).between(bounds[-2], bounds[-1]))
        if not replaceable:
            _write_parts(matching(df, old, key, "left_anti"), path, partition_cols, files)
            return
        old = old.select(*[F.col(k).alias(f"_old_{k}") for k in key], F.coalesce(replaceable, F.lit(False)).alias("_gives_way"))
        found = df.join(old, _same([F.col(k) for k in key], [F.col(f"_old_{k}") for k in key]), "left").persist()
        better = found.where("_gives_way").select(df.columns)
        if not better.isEmpty():
            kept = matching(in_partitions(stored, better, partition_cols), better, key, "left_anti")
            rewrite_partitions(kept.select(df.columns).union(better), path, partition_cols, small=small)
        _write_parts(found.where(F.col("_gives_way").isNull()).select(df.columns), path, partition_cols, files)
    finally:
        df.unpersist()
        if found is not None:
            found.unpersist()


def rewrite_partitions(rows: DataFrame, path: str, partition_cols: Sequence[str],
                       emptied: DataFrame | None = None, small: bool = False) -> None:
    """Let ``rows`` take the place of all rows in the partitions that they belong to.

    ``emptied`` lists partitions, of dates or plain words, that are left without rows.  ``rows`` may read the table
    itself: they are stored in full in a folder inside it that readers skip, then written over
    the old partitions.  After a stop, ``finish_rewrites`` repeats the second step.
    """
    spark = rows.sparkSession
    copy = f"{path}/_rewrites/{uuid.uuid4().hex}"
    if emptied is not None:
        emptied.select(*partition_cols).distinct().write.parquet(f"{copy}/emptied")
    clustered(rows, partition_cols, MANY if small else None).write.partitionBy(*partition_cols).parquet(f"{copy}/rows")
    _finish(spark, path, copy, rows.schema, partition_cols)
    hpath, fs = _hadoop_path(spark, copy)
    fs.delete(hpath, True)


def _finish(spark: SparkSession, path: str, copy: str, schema: T.StructType, partition_cols: Sequence[str]) -> None:
    # The copy's files hold one partition each, so they are written again without a shuffle.
    replace_partitions(read_partitioned(spark, f"{copy}/rows", schema, partition_cols), path, partition_cols)
    if path_exists(spark, f"{copy}/emptied"):
        # One row for each emptied partition: days of a table, not data.
        none = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name not in partition_cols]))
        for row in spark.read.parquet(f"{copy}/emptied").collect():
            folder = "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if row[c] is None else row[c]}" for c in partition_cols)
            none.coalesce(1).write.mode("overwrite").parquet(f"{path}/{folder}")
    hpath, fs = _hadoop_path(spark, f"{copy}/_FINISHED")
    fs.create(hpath).close()


def finish_rewrites(spark: SparkSession, path: str, schema: T.StructType, partition_cols: Sequence[str]) -> None:
    """Complete rewrites of the table that were stopped after their rows had been stored."""
    hpath, fs = _hadoop_path(spark, f"{path}/_rewrites")
    for status in fs.listStatus(hpath) if fs.exists(hpath) else []:
        copy = status.getPath().toString()
        if path_exists(spark, f"{copy}/rows/_SUCCESS") and not path_exists(spark, f"{copy}/_FINISHED"):
            _finish(spark, path, copy, schema, partition_cols)


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")


def register_table(spark: SparkSession, name: str, schema: T.StructType,
                   partition_cols: Sequence[str], path: str) -> None:
    """Create a catalog table over ``path`` if it is absent (partitioned Parquet)."""
    if "." in name:
        ensure_namespace(spark, name.rsplit(".", 1)[0])
    data = [f for f in schema.fields if f.name not in partition_cols]
    parts = _partition_fields(partition_cols)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data + parts)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
              f"PARTITIONED BY ({', '.join(partition_cols)}) LOCATION '{path}'")


def table_location(spark: SparkSession, name: str) -> str:
    """The folder of a catalog table."""
    return (spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"])


def refresh_table(spark: SparkSession, name: str) -> None:
    """Make partitions written by path visible through the catalog name."""
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)
