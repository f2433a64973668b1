"""Jobs that follow delivered batches of trades: live candles, and trades that came too late.

Trades carry the ``batch_id`` that delivered them, and batches arrive in ascending order.  The
watermark moves from batch to batch, however many of them a micro-batch takes, so results don't
depend on how the input is cut.  What a job must remember is written as one small table for each
micro-batch, read by the next: a micro-batch that is run again starts from the same point and
gives the same rows.

Each job owns one folder, with its checkpoint inside.  Start it on the same folder to resume it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from candlewick import schemas
from candlewick.functions.time import floor_to, micros, to_micros
from candlewick.operators import candles as C
from candlewick.operators import watermark as WM
from candlewick.operators.trades import POSITION, distinct_deliveries
from candlewick.sinks.tables import (DAY, append_new, create_folder, delete_folder, folder_names, path_exists,
                                     read_partitioned, with_day)
from candlewick.streaming.jobs import DEFAULT_TRIGGER, with_trigger

DURATION, SLIDE = "1 minute", "10 seconds"
SNAPSHOTS_KEPT = 6  # a minute of them on a 10-second trigger, for readers that are still at work

OPEN_FROM = T.StructField("open_from", T.LongType())  # windows that end after this instant can still change
TRADES = T.StructType([f for f in schemas.TRADE_TICKS.fields if f.name not in ("arrival_time", "exchange")])
LIVE = T.StructType([*schemas.CANDLE.fields, T.StructField("last_batch", T.LongType())])
CLOSED = T.StructType([*LIVE.fields, T.StructField(DAY, T.DateType())])
OPEN = T.StructType([*LIVE.fields, T.StructField("closed", T.BooleanType()), OPEN_FROM])
MARKS = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("timestamp", T.TimestampType())])
LATE = T.StructType([*schemas.TRADE_TICKS.fields, T.StructField("windows_lost", T.IntegerType()),
                     T.StructField(DAY, T.DateType())])


class Snapshots:
    """A table that every micro-batch writes anew, in a folder named for the micro-batch."""

    def __init__(self, path: str, schema: T.StructType):
        self.path, self.schema, self.written = path, schema, []

    def before(self, spark: SparkSession, epoch: int) -> DataFrame:
        """What the micro-batch before ``epoch`` left; empty for the first."""
        if epoch == 0:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.path}/{epoch - 1}")

    def store(self, rows: DataFrame, epoch: int) -> None:
        """Write the table of ``epoch`` and delete the oldest that this object wrote."""
        rows.select(self.schema.names).write.mode("overwrite").parquet(f"{self.path}/{epoch}")
        self.written.append(epoch)
        if len(self.written) > SNAPSHOTS_KEPT:
            delete_folder(rows.sparkSession, f"{self.path}/{self.written.pop(0)}")

    def latest(self, spark: SparkSession) -> DataFrame:
        """The newest table that is complete."""
        done = [int(name) for name in folder_names(spark, self.path) if path_exists(spark, f"{self.path}/{name}/_SUCCESS")]
        return spark.read.schema(self.schema).parquet(f"{self.path}/{max(done)}") if done else spark.createDataFrame([], self.schema)


def _after(end_us: Column, instant: int | None) -> Column:
    return F.lit(True) if instant is None else end_us > F.lit(instant)


def update_live_candles(batch: DataFrame, epoch: int, root: str, trades: Snapshots, open_candles: Snapshots) -> None:
    """Bring the live candles up to date with a micro-batch.

    Trades in windows that can still change are remembered, and these windows are computed anew.
    A window is final once a batch has begun after the watermark passed its end; it then moves to
    the table of closed candles.  The snapshot written last makes all changes visible at once.
    """
    remembered = trades.before(batch.sparkSession, epoch)
    since = remembered.agg(F.max("open_from")).first()[0]
    rows = distinct_deliveries(remembered.select(TRADES.names).union(
        batch.where(F.col("timestamp").isNotNull()).select(TRADES.names))).persist()
    marks = WM.batch_watermarks(rows)
    before_last, watermark = marks.agg(F.max_by("wm_before_us", "batch_id"), F.max("wm_after_us")).first()
    open_from = max((at for at in (since, before_last) if at is not None), default=None)
    cuts = marks.select("batch_id", C.earliest_open_start(F.col("wm_before_us"), DURATION, SLIDE).alias("earliest_start"))
    end = to_micros("window_end")
    candles = C.ohlcv(rows, DURATION, SLIDE, cuts=cuts, with_batch=True).where(_after(end, since)).persist()
    try:
        append_new(with_day(candles.where(~_after(end, open_from)), "window_start"), f"{root}/closed",
                   ["window_start", "ticker"], [DAY], schema=CLOSED, prune_on=DAY, ordered="window_start")
        kept_from = F.lit(open_from).cast("long").alias("open_from")
        last_end = floor_to(to_micros("timestamp"), micros(SLIDE)) + F.lit(micros(DURATION))
        trades.store(rows.where(_after(last_end, open_from)).select("*", kept_from), epoch)
        open_candles.store(candles.where(_after(end, open_from))
                           .select("*", (end <= F.lit(watermark)).alias("closed"), kept_from), epoch)
    finally:
        candles.unpersist()
        rows.unpersist()


def start_live_candles(ticks: DataFrame, root: str, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Keep candles in the folder ``root`` that show open windows as they stand after each micro-batch."""
    create_folder(ticks.sparkSession, f"{root}/closed")
    trades = Snapshots(f"{root}/trades", T.StructType([*TRADES.fields, OPEN_FROM]))
    open_candles = Snapshots(f"{root}/open", OPEN)
    writer = (ticks.writeStream.option("checkpointLocation", f"{root}/checkpoint")
              .foreachBatch(lambda df, epoch: update_live_candles(df, epoch, root, trades, open_candles)))
    return with_trigger(writer, trigger).start()


def read_live_candles(spark: SparkSession, root: str) -> DataFrame:
    """All candles as of the last complete micro-batch, one row for each window and ticker.

    ``closed`` tells whether the watermark has passed the window's end.
    """
    now = Snapshots(f"{root}/open", OPEN).latest(spark)
    final = (read_partitioned(spark, f"{root}/closed", CLOSED, [DAY])
             .where(to_micros("window_end") <= now.agg(F.max("open_from")).scalar()))
    return final.select(*LIVE.names, F.lit(True).alias("closed")).union(now.select(*LIVE.names, "closed"))


def capture_late_trades(batch: DataFrame, epoch: int, root: str, marks: Snapshots) -> None:
    """Store the trades of a micro-batch that came after some of their windows had closed.

    The greatest event times up to the last two batches are all that later ones need.
    """
    rows = batch.where(F.col("timestamp").isNotNull()).persist()
    try:
        seen = marks.before(batch.sparkSession, epoch).union(rows.select(MARKS.names))
        watermarks = WM.batch_watermarks(seen)
        late = (rows.join(watermarks.select("batch_id", "wm_before_us"), "batch_id")
                .withColumn("windows_lost", WM.windows_lost("timestamp", "wm_before_us", DURATION, SLIDE))
                .where("windows_lost > 0"))
        append_new(distinct_deliveries(with_day(late).select(LATE.names)), f"{root}/trades", POSITION, [DAY],
                   schema=LATE, prune_on=DAY, ordered="topic_offset")
        marks.store(watermarks.select("batch_id", F.col("max_event_time").alias("timestamp"))
                    .orderBy(F.desc("batch_id")).limit(2), epoch)
    finally:
        rows.unpersist()


def start_late_trades(ticks: DataFrame, root: str, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Write each trade that the candle job loses, wholly or in some windows, to a table in the folder ``root``."""
    create_folder(ticks.sparkSession, f"{root}/trades")
    marks = Snapshots(f"{root}/marks", MARKS)
    writer = (ticks.writeStream.option("checkpointLocation", f"{root}/checkpoint")
              .foreachBatch(lambda df, epoch: capture_late_trades(df, epoch, root, marks)))
    return with_trigger(writer, trigger).start()


def read_late_trades(spark: SparkSession, root: str) -> DataFrame:
    """Late trades with all their columns and the number of windows that miss them."""
    return read_partitioned(spark, f"{root}/trades", LATE, [DAY]).drop(DAY)


def candle_losses(late: DataFrame, candles: DataFrame) -> DataFrame:
    """What each window and ticker lost to lateness, and whether ``candles`` has a candle there at all."""
    slide = micros(SLIDE)
    first = floor_to(to_micros("timestamp") - F.lit(micros(DURATION)), slide) + F.lit(slide)
    windows = F.sequence(first, first + (F.col("windows_lost") - 1) * F.lit(slide), F.lit(slide).cast("long"))
    lost = (late.withColumn("_lost", F.explode(windows))
            .groupBy(F.timestamp_micros("_lost").alias("window_start"), "ticker")
            .agg(F.count(F.lit(1)).alias("lost_trades"),
                 F.sum(F.col("size").cast("decimal(19,0)")).try_cast("long").alias("lost_volume"),
                 F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch")))
    held = candles.select(F.col("window_start").alias("_start"), F.col("ticker").alias("_ticker"), F.lit(True).alias("_held"))
    return (lost.join(held, (F.col("window_start") == F.col("_start")) & F.col("ticker").eqNullSafe(F.col("_ticker")), "left")
            .select(*lost.columns, F.col("_held").isNotNull().alias("has_candle")))
