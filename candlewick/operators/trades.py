"""Trade projection, de-duplication, the ingest filter and the ingest stamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A delivered message is identified by its position on the topic; two rows at
# the same position are copies of one delivery (a replayed micro-batch).
POSITION = ["topic_partition", "topic_offset"]

TRADE_COLUMNS = ["batch_id", "topic_partition", "topic_offset", "timestamp", "ticker",
                 "price", "size", "exchange"]


def distinct_deliveries(df: DataFrame) -> DataFrame:
    """One row per topic position: replayed copies count once.

    Rows at one position are exact copies, so this is ``distinct`` over the
    columns at hand: a hash aggregate that merges copies map-side and shuffles
    on a hash of the whole row, so no key is hot.
    """
    return df.distinct()


def project_trades(decoded: DataFrame, record: str = "record",
                   keep: list[str] | None = None, with_exchange: bool = True) -> DataFrame:
    """Flatten a decoded trade struct into typed trade columns, in wire order.

    Price is cast to double and size to long whatever the record declares;
    the candle job can leave the exchange out.
    """
    cols = [F.col(c) for c in (keep or [])]
    cols += [F.col(f"{record}.ticker").alias("ticker"),
             F.col(f"{record}.price").cast("double").alias("price"),
             F.col(f"{record}.size").cast("long").alias("size")]
    if with_exchange:
        cols.append(F.col(f"{record}.exchange").alias("exchange"))
    cols.append(F.col(f"{record}.timestamp").alias("timestamp"))
    return decoded.select(*cols)


def is_valid_trade(price: str = "price", size: str = "size", ticker: str = "ticker") -> Column:
    """The ingest filter: positive price, positive size and a ticker.

    NaN and positive infinity order above zero, so they pass; an empty ticker
    passes.  A null price or size makes the predicate null, which drops the row.
    """
    return (F.col(price) > 0) & (F.col(size) > 0) & F.col(ticker).isNotNull()


def valid_trades(df: DataFrame) -> DataFrame:
    """Rows that pass the ingest filter (no de-duplication)."""
    return df.where(is_valid_trade())


def rejection_reason() -> Column:
    """The first filter condition a row fails, or null if it passes."""
    return (F.when(F.col("price").isNull(), F.lit("null_price"))
            .when(~(F.col("price") > 0), F.lit("price_not_positive"))
            .when(F.col("size").isNull(), F.lit("null_size"))
            .when(~(F.col("size") > 0), F.lit("size_not_positive"))
            .when(F.col("ticker").isNull(), F.lit("null_ticker")))


def rejected_trades(df: DataFrame) -> DataFrame:
    """Rows the ingest filter drops, with the first condition they fail."""
    return df.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def stamp(df: DataFrame, column: str = "processed_at", at: Column | None = None) -> DataFrame:
    """Add the processing time; ``current_timestamp`` is one value per query run."""
    return df.withColumn(column, at if at is not None else F.current_timestamp())
