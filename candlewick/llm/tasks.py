"""Building blocks of the operators: a pass over texts, and gapless numbering."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm.words import SLICE_BYTES, slices

ROWS_PER_TASK = 100_000


def column(name: str):
    return F.col(f"`{name}`")


def per_text(docs: DataFrame, compute: Callable[[pa.Array], Sequence], schema: str,
             text: str = "text", keep: Sequence[str] | None = None,
             also: Sequence[str] = (), size: int = SLICE_BYTES) -> DataFrame:
    """Add what ``compute`` returns for each text, without a shuffle.

    ``compute`` gets an Arrow array of texts, a small slice at a time, and returns one
    array for each field of ``schema``; columns named in ``also`` follow as further
    arguments.  The columns in ``keep`` (all by default)
    come back inside the struct column ``row``, so that no name can clash.
    """
    columns = list(docs.columns if keep is None else keep)
    # A text that is kept goes to the workers once, inside its row.
    inside = columns.index(text) if text in columns and docs.schema[text].dataType == T.StringType() else None
    texts = [column(text).cast("string").alias("text")] if inside is None else []
    source = docs.select(F.struct(*[column(c) for c in columns]).alias("row"), *texts,
                         *[column(c).alias(f"also_{c}") for c in also])
    added = T._parse_datatype_string(schema)

    def run(batches):
        for batch in batches:
            if inside is not None:
                row, *others = batch.columns
                batch = pa.RecordBatch.from_arrays([row, row.field(inside), *others],
                                                   names=["row", "text", *batch.schema.names[1:]])
            for part in slices(batch, "text", size):
                values = compute(*part.columns[1:])
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), *[v if isinstance(v, pa.Array) else pa.array(v) for v in values]],
                    names=["row", *added.names])

    return source.mapInArrow(run, T.StructType([source.schema["row"], *added.fields]))


def numbered(df: DataFrame, by: str, name: str, row_id: str = "row_id") -> DataFrame:
    """Number the rows of each group from 0 without gaps, in a new column ``name``.

    Groups are split into parts of bounded size that are numbered on their own and
    then shifted by the rows of the parts before, so a group may hold most rows.
    ``df`` must read stored rows, with a different ``row_id`` on each.
    """
    parts = max(1, df.count() // ROWS_PER_TASK)
    split = df.withColumn("_part", F.pmod(F.xxhash64(row_id), F.lit(parts)))
    before = Window.partitionBy(by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (split.groupBy(by, "_part").agg(F.count("*").alias("_rows"))
              .select(by, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift")))
    inside = F.row_number().over(Window.partitionBy(by, "_part").orderBy(row_id))
    return (split.withColumn("_number", inside).join(shifts, [by, "_part"])
            .withColumn(name, F.col("_shift") + F.col("_number") - 1)
            .drop("_part", "_number", "_shift"))
