"""Turn raw documents into packed training sequences, one stored stage after another.

    from corpus_pipeline import run
    sequences = run(spark, "/path/to/tables")

The folder holds documents, labels and benchmark as Parquet tables.  Every stage reads what
the one before it stored, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import corpus_queries, decontaminate, near_duplicates, packing, personal_data, quality
from candlewick.llm.storage import documents, settled, table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier takes for low quality."""
    graded = quality.grade_documents(docs, table(spark, folder, "labels"), corpus_queries.rating())
    return graded.where("kept").select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by a similarity of 0.8 or more: the one with the least id."""
    kept = near_duplicates.near_duplicates(docs, percent=80).where("kept").select("doc_id").distinct()
    return (docs.join(kept.withColumnRenamed("doc_id", "_kept"), F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    found = decontaminate.find_passages(docs, table(spark, folder, "benchmark"))
    return found.where("n_hit = 0").select("row.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    found = personal_data.find_personal_data(docs)
    return (found.select("row.*", "spans").withColumn("text", personal_data.masked(F.col("text"), F.col("spans")))
            .withColumn("n_chars", F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars")))
            .select(*docs.columns))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents' tokens into sequences of up to 1024."""
    # Executors still hold memory of the stages before, so workers remember fewer words.
    return packing.pack(docs, corpus_queries.tokenizer_file("byte_bpe_50k.json"), remembered=250_000)


STAGES = [
    ("good quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
