"""candlewick: market-trade pipelines on Spark.

Exchange feeds are normalised and published as framed Avro messages; trade
messages are decoded, filtered, audited per micro-batch and routed to an
accepted or a dead-letter table; open/high/low/close/volume candles are built
over sliding event-time windows.  Every operator is a DataFrame -> DataFrame
function, so the same code runs in batch jobs and in Structured Streaming.
"""

__version__ = "0.1.0"
