"""Shards of nearly equal size that keep equal texts together."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.storage import settled
from candlewick.llm.tasks import column, numbered

#: Groups above 1/FINE of a shard are placed one by one; the others in FINE bundles a shard.
FINE = 256


class _Rooms:
    """Bins by remaining room in a binary tree of fixed depth, one level for each bit."""

    def __init__(self, most: int):
        self.depth = most.bit_length()
        self.below: dict[tuple[int, int], int] = defaultdict(int)
        self.bins: dict[int, list[int]] = defaultdict(list)

    def _count(self, room: int, by: int) -> None:
        for level in range(self.depth + 1):
            self.below[level, room >> level] += by

    def add(self, room: int, which: int) -> None:
        self.bins[room].append(which)
        self._count(room, 1)

    def tightest(self, size: int) -> tuple[int, int] | None:
        """Take out the bin with the least room of ``size`` or more."""
        level, node = 0, size
        if not self.below[0, size]:
            # Climb until a right-hand neighbour holds bins, then go down on its left.
            while level <= self.depth and (node & 1 or not self.below[level, node + 1]):
                level, node = level + 1, node >> 1
            if level > self.depth:
                return None
            node += 1
            while level:
                level, node = level - 1, node << 1
                node += not self.below[level, node]
        self._count(node, -1)
        return node, self.bins[node].pop()


def best_fit(sizes: Sequence[int], capacity: int) -> list[int]:
    """The bin of each item: largest first, each into the tightest bin that has room.

    An item above the capacity gets a bin of its own.
    """
    rooms, bins, out = _Rooms(max(capacity, 1)), 0, [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        if sizes[i] > capacity:
            out[i], bins = bins, bins + 1
            continue
        room, which = rooms.tightest(sizes[i]) or (capacity, bins)
        bins += which == bins
        out[i] = which
        rooms.add(room - sizes[i], which)
    return out


def fill_shards(sizes: Sequence[int], shards: int) -> list[int]:
    """Best fit with the least capacity, to 1/10,000, that needs no more than ``shards`` bins.

    An item above a fair share first gets a bin of its own; what is fair then is worked out
    anew for the other items and bins.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    total, alone = sum(sizes), 0
    while alone < len(order) and sizes[order[alone]] * (shards - alone) > total:
        total, alone = total - sizes[order[alone]], alone + 1
    rest, left = [sizes[i] for i in order[alone:]], shards - alone
    low, high = -(-total // left) if rest else 0, total
    step = max(1, low // 10_000)
    found = [0] * len(rest)
    while rest and low <= high:
        middle = (low + high) // 2
        bins = best_fit(rest, middle)
        if max(bins) < left:
            found, high = bins, middle - step
        else:
            low = middle + step
    out = [0] * len(sizes)
    for i, shard in zip(order, [*range(alone), *[alone + bin for bin in found]]):
        out[i] = shard
    return out


def balanced_shards(docs: DataFrame, shards: int = 16, id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards of nearly equal bytes.

    Returns ``id``, size (UTF-8 bytes of the text plus 1), text_crc32, shard and slot
    (the row's place in its shard, from 0 without gaps).  Rows with equal texts share a
    shard.  A null text counts as empty.  Repeated rows each get a slot.  If one text's
    copies exceed a fair share, they fill a shard alone and the others share the rest
    evenly.  The driver places at most 2 * FINE * shards items, whatever the input holds.
    """
    spark = docs.sparkSession
    body = F.coalesce(column(text).cast("string"), F.lit(""))
    rows = settled(docs.select(
        column(id).alias("id"), (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"), F.xxhash64(body).alias("text_hash"),
        F.monotonically_increasing_id().alias("row_id")), "shard-rows")
    total = rows.agg(F.sum("size")).first()[0] or 0
    same = ["text_hash", "text_crc32", "size"]
    groups = rows.groupBy(*same).agg(F.sum("size").alias("bytes"))
    bundle = F.pmod(F.col("text_hash"), F.lit(FINE * shards))
    # No more than FINE * shards groups can be as large as this.
    large = F.col("bytes") * FINE * shards >= total
    items = (groups.withColumn("large", large)
             .groupBy("large", F.when(F.col("large"), F.col("text_hash")).otherwise(bundle).alias("item"))
             .agg(F.sum("bytes").alias("bytes")).orderBy("large", "item").collect())
    placed = fill_shards([r["bytes"] for r in items], shards)
    schema = "item long, shard int"
    alone = spark.createDataFrame([(r["item"], s) for r, s in zip(items, placed) if r["large"]], schema)
    bundled = spark.createDataFrame([(r["item"], s) for r, s in zip(items, placed) if not r["large"]], schema)
    sharded = (rows
               .join(F.broadcast(alone.toDF("text_hash", "_alone")), "text_hash", "left")
               .withColumn("_bundle", bundle)
               .join(F.broadcast(bundled.toDF("_bundle", "_bundled")), "_bundle", "left")
               .withColumn("shard", F.coalesce("_alone", "_bundled")))
    return (numbered(sharded.select("row_id", "id", "size", "text_crc32", "shard"), "shard", "slot")
            .select(F.col("id").alias(id), "size", "text_crc32", "shard", "slot"))
