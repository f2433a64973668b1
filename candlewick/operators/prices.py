"""Prices of tickers at given moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.time import MICROS, floor_to, to_micros
from candlewick.operators.trades import POSITION


def with_price_at(moments: DataFrame, trades: DataFrame, at: str = "at", into: str = "price_at") -> DataFrame:
    """Add the price of the ticker's last trade at or before ``at``, however old; null if there is none.

    Among trades of one instant the highest topic position is last.  Trades and moments are put in
    order within an hour of a ticker, and hours are joined by their last prices, so a busy ticker
    spreads over tasks and no trade is paired with a moment.
    """
    order = ["_us", "_asked", *[f"_{c}" for c in POSITION]]
    sold = trades.select("ticker", to_micros("timestamp").alias("_us"), F.lit(False).alias("_asked"),
                         *[F.col(c).alias(f"_{c}") for c in POSITION], F.col("price").alias("_price"))
    asked = moments.select("ticker", to_micros(at).alias("_us"), F.lit(True).alias("_asked"), F.struct("*").alias("_row"))
    rows = (sold.unionByName(asked, allowMissingColumns=True)
            .withColumn("_hour", floor_to(F.col("_us"), MICROS["hour"])))
    inside = Window.partitionBy("ticker", "_hour").orderBy(*order)
    found = rows.withColumn("_here", F.last("_price", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    last = F.max_by("_price", F.when(F.col("_price").isNotNull(), F.struct(*order)))
    earlier = Window.partitionBy("ticker").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (rows.groupBy("ticker", "_hour").agg(last.alias("_last"))
             .select(F.col("ticker").alias("_t"), F.col("_hour").alias("_h"),
                     F.last("_last", ignorenulls=True).over(earlier).alias("_before")))
    return (found.where("_asked").join(hours, F.col("ticker").eqNullSafe(F.col("_t")) & (F.col("_hour") == F.col("_h")), "left")
            .select("_row.*", F.coalesce("_here", "_before").alias(into)))


def moves_after(news: DataFrame, trades: DataFrame, minutes: int = 15) -> DataFrame:
    """Add price_before, price_after and their ratio to news: at ``created_at`` and ``minutes`` later.

    ``news`` has one row for each topic position and ticker.
    """
    key = [*POSITION, "ticker"]
    later = F.timestamp_micros(to_micros("created_at") + F.lit(minutes * MICROS["minute"]))
    moments = news.select(*key, F.struct("*").alias("news"), F.posexplode(F.array("created_at", later)).alias("after", "at"))
    price = with_price_at(moments, trades)
    return (price.groupBy(*key)
            .agg(F.first("news").alias("news"), F.max(F.when(F.col("after") == 0, F.col("price_at"))).alias("price_before"),
                 F.max(F.when(F.col("after") == 1, F.col("price_at"))).alias("price_after"))
            .select("news.*", "price_before", "price_after", (F.col("price_after") / F.col("price_before")).alias("ratio")))
