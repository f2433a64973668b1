"""Writers for the trade, candle, quarantine and message tables."""
