"""Results that must not depend on how large the input or a text is."""

import random

import pytest
from pyspark.sql import functions as F

from candlewick.llm import labelled, line_rules, quality, token_files
from tests.llm.rows import prose
from tests.llm.test_corpora import WORD_BPE


def test_shared_lines_get_one_verdict_at_two_host_sizes(spark):
    """Every tenth document of both hosts consists of a line that the others of these share."""
    rng = random.Random(12)
    menu = prose(rng, 60)
    rows = [(f"{host}{i}", host, menu + "\n" + prose(rng, 5) if i % 10 == 0 else prose(rng, 65))
            for host, size in (("small", 60), ("large", 900)) for i in range(size)]
    docs = spark.createDataFrame(rows, "doc_id string, source string, text string")
    kept = {r["doc_id"]: r["kept"] for r in line_rules.shared_line_rules(docs).collect()}
    assert all(kept[i] == (int(i[5:]) % 10 > 0) for i in kept)


def test_what_is_left_without_shared_lines_has_to_pass_all_rules(spark):
    """Each text passes as a whole, since the long menu thins out what is wrong with the rest."""
    rng = random.Random(21)
    menu, phrase, line = prose(rng, 60), prose(rng, 10), prose(rng, 3)
    rest = {"good": prose(rng, 40),
            "repeated words": f"{phrase} {phrase} {prose(rng, 15)}",
            "symbols": prose(rng, 40) + " #" * 5,
            "repeated lines": "\n".join([line] * 4 + [prose(rng, 15) for _ in range(3)]),
            "long words": " ".join(["ab" * 12] * 6 + [prose(rng, 5)] + ["xy" * 12] * 6 + [prose(rng, 5)]),
            "short words": " ".join(f"{chr(97 + i)} {i}" for i in range(20)),
            "few words": prose(rng, 19)}
    rows = [(name, f"{menu}\n{text}\n") for name, text in rest.items()]
    docs = spark.createDataFrame(rows, "doc_id string, text string").withColumn("source", F.lit("host"))
    got = {r["doc_id"]: r for r in line_rules.shared_line_rules(docs, min_left=0.2).collect()}
    assert not any(r["base_failed"] for r in got.values())
    assert {r["n_removed_words"] for r in got.values()} == {60}
    assert [name for name in rest if got[name]["kept"]] == ["good"]


def test_quality_model_is_fitted_outside_the_calling_process(spark, monkeypatch):
    rng = random.Random(22)
    docs = spark.createDataFrame([(i, prose(rng, 30) + " #" * (i % 2 * 20)) for i in range(60)], "doc_id long, text string")
    monkeypatch.setattr(quality, "features", None)  # for this process only
    graded = quality.grade_documents(docs, docs.selectExpr("doc_id", "1 - doc_id % 2 grade"), F.col("grade"))
    assert all(r["kept"] == (r["row"]["doc_id"] % 2 == 0) for r in graded.collect())


def test_long_texts_are_learned_from_by_a_window(spark):
    docs = spark.createDataFrame([(1, "a" * 50_000), (2, "b" * 10), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, toxic int")
    known = labelled.labelled_texts(docs, labels, F.col("toxic"), 5).to_pylist()
    assert sorted((r["label"], r["text"]) for r in known) == [(0, "b" * 10), (1, "a" * labelled.LONGEST)]
    with pytest.raises(ValueError, match="different labels"):
        labelled.labelled_texts(docs, spark.range(200).toDF("doc_id"), F.col("doc_id"), 5)


def test_token_files_keep_negative_and_null_ids(spark, tmp_path):
    docs = spark.createDataFrame([(-1, "one"), (None, "two"), (-7, "three"), (0, None)], "doc_id long, text string")
    files = token_files.write_token_files(docs.repartition(3), f"file://{tmp_path}/tokens", WORD_BPE)
    found = token_files.read_token_files(files)
    assert [r["id"] for r in found.orderBy("start").collect()] == [None, -7, -1, 0]
    assert found.rdd.getNumPartitions() == files.count()
