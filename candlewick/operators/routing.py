"""Whole-batch routing of kept trades by the batch's audit verdict."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame

from candlewick.operators import quality as Q
from candlewick.operators.trades import TRADE_COLUMNS, distinct_deliveries, is_valid_trade

AUDIT_NAMES = {"price_range": "price_violations", "allowed_ticker": "ticker_violations"}
ROUTED_COLUMNS = ["destination", "batch_id", "topic_partition", "topic_offset", "timestamp",
                  "ticker", "price", "size", "exchange"]


def kept_trades(ticks: DataFrame) -> DataFrame:
    """Distinct deliveries passing the ingest filter.

    Filtering before de-duplication is safe (copies are identical) and
    shrinks the shuffle.
    """
    return distinct_deliveries(ticks.where(is_valid_trade()).select(*TRADE_COLUMNS))


def route_batches(ticks: DataFrame, checks: Sequence[Q.Check]) -> DataFrame:
    """Kept rows with the destination their batch's verdict gives them."""
    kept = kept_trades(ticks)
    # Copies cannot change a verdict, so the audit reads the filtered rows
    # as delivered and reduces them map-side, without the de-duplication.
    verdicts = Q.audit(ticks.where(is_valid_trade()), checks, "batch_id", names=AUDIT_NAMES)
    return Q.route(kept, verdicts).select(*ROUTED_COLUMNS)


