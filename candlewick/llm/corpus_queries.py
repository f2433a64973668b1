"""Jobs over a folder of tables, each one operator applied to the whole ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import (
    decontaminate,
    language_model,
    line_rules,
    near_duplicates,
    packing,
    personal_data,
    quality,
    repeated_passages,
    sharding,
    token_files,
    toxicity,
)
from candlewick.session import run_dir
from candlewick.llm.storage import documents, table


def tokenizer_file(name: str) -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names, the same on all machines."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that also occur in a benchmark passage of 10 words."""
    found = decontaminate.find_passages(documents(spark, folder).select("doc_id", "text"),
                                        table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in 16 shards of nearly equal bytes, equal texts together."""
    return (sharding.balanced_shards(documents(spark, folder))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts of each document, and whether enough is left without shared lines."""
    return line_rules.shared_line_rules(documents(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles, directly or by links."""
    return near_duplicates.near_duplicates(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All tokens of all documents in training sequences of up to 1024 tokens."""
    return packing.pack(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to binary files and list the documents found in them."""
    files = token_files.write_token_files(documents(spark, folder), run_dir(spark, "tokens"),
                                          tokenizer_file("word_bpe_49k.json"))
    return token_files.read_token_files(files).withColumnRenamed("id", "doc_id")


def _share(parts: int):
    """A fixed part of the documents, from 0 to ``parts`` - 1, by checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned without the fifth that is held out."""
    known = table(spark, folder, "labels").where(_share(5) != 0)
    held_out = F.coalesce(_share(5) == 0, F.lit(False))
    return (toxicity.score_toxicity(documents(spark, folder), known, F.col("toxic"), keep=["doc_id"])
            .select("row.doc_id", "score")
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document, learned without the seventh that is held out."""
    return language_model.score_texts(documents(spark, folder), _share(7) != 2)


def rating():
    """Grade of a labelled document: 0 for low quality, 1 for toxic, 2 for neither."""
    return F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of each document, and whether it is likely better than low quality."""
    graded = quality.grade_documents(documents(spark, folder), table(spark, folder, "labels"), rating(), keep=["doc_id"])
    return graded.select("row.doc_id", "expected_grade", "tail", "kept")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: how much of each fixed form, and where all of it lies."""
    found = personal_data.find_personal_data(documents(spark, folder).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == personal_data.KINDS.index(kind))).cast("long")
    return found.select("row.doc_id", *[count(k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")],
                        F.sha2(personal_data.written(F.col("base")), 256).alias("base_sha256"),
                        personal_data.written(F.col("spans")).alias("spans"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in passages of 400 bytes or more that occur twice, and a hash of the rest."""
    found = repeated_passages.repeated_passages(documents(spark, folder), keep=["doc_id"])
    return found.select("row.doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
