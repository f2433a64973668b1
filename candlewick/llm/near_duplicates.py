"""Near-duplicate documents: one-permutation MinHash finds candidates, full shingle sets decide.

A document's shingles are hashed once; each falls into one of BANDS * ROWS bins that keep
their least hash.  Empty bins copy a bin chosen by a fixed random order (optimal
densification).  Documents that agree on all bins of a band share a bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm import words as W
from candlewick.llm.components import components
from candlewick.llm.storage import settled
from candlewick.llm.tasks import column, per_text

SHINGLE = 5
BANDS, ROWS = 42, 6  # two documents at a similarity of 0.85 share no bucket once in 400 million pairs
BINS = BANDS * ROWS
_ORDER = np.random.default_rng(17).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)
BLOCK = 256  # classes compared with each other at a time, where the centre doesn't settle a bucket
_COLUMNS = 8192
_EMPTY = np.uint64(2**64 - 1)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([values[:1] == values[:1], values[1:] != values[:-1]])]


def _sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    t = W.Texts(texts)
    shingles, bounds = t.windows(SHINGLE)
    b = bounds.tolist()
    return [_distinct(shingles[i:j]) for i, j in zip(b, b[1:])]


def _key(shingles: np.ndarray) -> np.ndarray:
    """128 bits that name a set, whatever its order."""
    return W.signed(np.array([shingles.sum(dtype=np.uint64), W.mix(shingles).sum(dtype=np.uint64)]))


def sketch(texts: pa.Array) -> list:
    """Size of each text's shingle set, a 128-bit key of the set, and its bucket in each band."""
    sets = _sets(texts)
    bins = np.full((len(sets), BINS), _EMPTY)
    keys = np.zeros((len(sets), 2), np.int64)
    for i, s in enumerate(sets):
        bins[i, (s % np.uint64(BINS)).astype(np.int64)[::-1]] = s[::-1]  # the least is written last
        keys[i] = _key(s)
    sizes = np.array([len(s) for s in sets], np.int64)
    row, at = np.nonzero((bins == _EMPTY) & (sizes > 0)[:, None])
    filled, step = bins.copy(), 0
    while len(row):
        value = bins[row, _ORDER[at, step]]
        filled[row, at] = value
        left = value == _EMPTY
        row, at, step = row[left], at[left], step + 1
    band = np.zeros((len(sets), BANDS), np.uint64)
    for r in range(ROWS):
        band = W.mix(band + filled[:, r::ROWS])
    band = W.mix(band + np.arange(BANDS, dtype=np.uint64))
    offsets = np.arange(0, band.size + 1, BANDS, dtype=np.int32)
    return [sizes, keys[:, 0], keys[:, 1],
            pa.ListArray.from_arrays(offsets, pa.array(W.signed(band.ravel())))]


def _full(texts: pa.Array) -> list:
    """The shingle set of each text, with the key that names it."""
    sets = _sets(texts)
    offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    values = np.concatenate([np.zeros(0, np.uint64), *sets])
    keys = np.array([_key(s) for s in sets], np.int64).reshape(-1, 2)
    return [keys[:, 0], keys[:, 1],
            pa.ListArray.from_arrays(offsets, pa.array(W.signed(values)))]


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    common = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
            .where(100 * common >= percent * (F.size("sa") + F.size("sb") - common)).select("a", "b"))


def _linked(rows: pa.Table, percent: int) -> pa.Table:
    """Compare all sets of two blocks; a link from each to the first one that it is tied to."""
    ids = rows["c"].to_numpy()
    lists = rows["shingles"].combine_chunks()
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(ids)), sizes)
    _, value, times = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = np.cumsum(times > 1) - 1
    use = times[value] > 1
    row, value = row[use], shared[value[use]]
    order = np.argsort(value, kind="stable")
    row, value = row[order], value[order]
    common = np.zeros((len(ids), len(ids)), np.float32)
    for low in range(0, int(value[-1]) + 1 if len(value) else 0, _COLUMNS):
        i, j = np.searchsorted(value, [low, low + _COLUMNS])
        has = np.zeros((len(ids), _COLUMNS), np.float32)
        has[row[i:j], value[i:j] - low] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    tied = 100 * common >= percent * (sizes[:, None] + sizes - common)
    label = np.arange(len(ids))
    while True:
        least = np.where(tied, label, len(ids)).min(axis=1, initial=len(ids))
        least = np.minimum(label, least)
        if (least == label).all():
            break
        label = least
    linked = label != np.arange(len(ids))
    return pa.table({"a": ids[linked], "b": ids[label[linked]]})


def _worth_comparing(labelled: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Classes that may be linked with one of another component: column c.

    Two sets that are similar enough share one of their rarest shingles: of n shingles, those
    that come first by frequency, one more than the set may lack in common with its partner.
    Texts that have only a frequent template in common thus drop out.  Shingles that occur once
    are the rarest and shared by none, so only their number matters.
    """
    shingles = (labelled.select("c", "l").distinct().join(sets, "c")
                .select("c", "l", F.size("shingles").alias("n"), F.explode("shingles").alias("s")))
    times = shingles.groupBy("s").agg(F.count("*").alias("times")).where("times > 1")
    common = (shingles.join(times, "s").groupBy("c", "l", "n")
              .agg(F.sort_array(F.collect_list(F.struct("times", "s"))).alias("common")))
    first = F.expr(f"cast(n - ceil(n * {percent} / 100.0) + 1 - (n - size(common)) as int)")
    rare = (common.withColumn("first", first).where("first > 0")
            .select("c", "l", F.explode(F.slice("common", 1, F.col("first"))).alias("rare")).select("c", "l", "rare.s"))
    mixed = rare.groupBy("s").agg(F.min("l").alias("low"), F.max("l").alias("high")).where("low != high")
    return rare.join(mixed, "s", "left_semi").select("c").distinct()


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text",
                    percent: int = 85) -> DataFrame:
    """Group documents linked by a shingle-set similarity of ``percent`` % or more.

    Words are runs without white space, compared without the case of A-Z; a shingle is five
    consecutive words, or the whole of a shorter text.  Documents with one and the same set
    are reduced to one class before any comparison.  In each bucket all classes are first
    compared with one centre only, the class that shares most buckets with others.  Where this
    leaves a centre's surroundings in several components, the sets that share one of their rarest
    shingles with another component are compared in blocks of bounded size that return a spanning
    set of links, so no link is lost and no list of all pairs arises.

    Returns for each input row: ``id``, n_shingles, component_id (the least id that links
    reach) and kept (true where the two ids are equal).  Texts without words, and null texts,
    have no shingles and stay alone.  Rows that repeat both id and text agree in all columns.
    """
    source = docs.select(column(id).alias("id"), column(text).alias("text"))
    rows = settled(per_text(source, sketch, "n_shingles long, k1 long, k2 long, bands array<long>", keep=["id"])
                   .select("row.id", "n_shingles", "k1", "k2", "bands",
                           F.monotonically_increasing_id().alias("row_id")), "sketches")
    # A class is named by one of its rows.
    classes = settled(rows.where("n_shingles > 0").groupBy("k1", "k2")
                      .agg(F.min("row_id").alias("c"), F.min("id").alias("id"), F.first("n_shingles").alias("n"),
                           F.first("bands").alias("bands")), "classes")
    members = classes.select("c", "n", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = settled(members.join(shared, "bucket"), "buckets")
    degree = members.groupBy("c").agg(F.sum("size").alias("degree"))
    centres = (members.join(degree, "c").groupBy("bucket")
               .agg(F.max(F.struct("degree", "c", "n")).alias("top"))
               .select("bucket", F.col("top.c").alias("d"), F.col("top.n").alias("m")))
    comparable = (F.least("n", "m") * 100 >= F.greatest("n", "m") * percent) & (F.col("c") != F.col("d"))
    pair = [F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")]
    star = settled(members.join(centres, "bucket").where(comparable).select(*pair).distinct(), "pairs")

    wanted = classes.join(members.select("c").distinct(), "c", "left_semi")
    texts = source.join(wanted.select("id").distinct().withColumnRenamed("id", "wanted"),
                        F.col("id").eqNullSafe(F.col("wanted")), "left_semi")
    sets = settled(per_text(texts, _full, "k1 long, k2 long, shingles array<long>", keep=["id"])
                   .join(wanted.select("k1", "k2", "c"), ["k1", "k2"])
                   .groupBy("c").agg(F.first("shingles").alias("shingles")), "shingle-sets")
    links = settled(_similar(star, sets, percent), "links")

    labelled = (members.join(centres, "bucket").select("d", "c").distinct()
                .join(components(links).toDF("c", "l"), "c", "left").withColumn("l", F.coalesce("l", "c")))
    labelled = settled(labelled, "surroundings")
    mixed = labelled.groupBy("d").agg(F.min("l").alias("low"), F.max("l").alias("high")).where("low != high")
    labelled = labelled.join(mixed, "d", "left_semi")
    labelled = settled(labelled.join(_worth_comparing(labelled, sets, percent), "c", "left_semi"), "unsettled")
    unsettled = (labelled.groupBy("d").agg(F.count("*").alias("size"))
                 .select("d", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")))
    block, other = F.pmod(F.xxhash64("c"), F.col("blocks")), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rest = (labelled.join(unsettled, "d").select("d", "c", block.alias("i"), "blocks").join(sets, "c")
            .select("d", "c", "shingles", "i", other.alias("j"))
            .select("d", "c", "shingles", F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j"))
            .groupBy("d", "i", "j").applyInArrow(lambda rows: _linked(rows, percent), "a long, b long"))
    labels = components(links.union(rest)).toDF("c", "label")

    grouped = classes.join(labels, "c", "left").select("k1", "k2", "id", F.coalesce("label", "c").alias("label"))
    least = grouped.groupBy("label").agg(F.min("id").alias("component_id"))
    found = grouped.join(least, "label").select("k1", "k2", "component_id")
    return (rows.join(found, ["k1", "k2"], "left")
            .select(F.col("id").alias(id), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(column(id))))
