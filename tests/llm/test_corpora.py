"""Operators that relate documents to each other or lay them out: duplicates, shards, tokens, packing."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from candlewick.llm import near_duplicates, packing, quality, sharding, token_files, tokens, toxicity
from candlewick.llm.tasks import per_text
from tests.llm.rows import empty_documents, odd_documents, prose

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(7)
    texts = []
    for family in range(12):
        base = prose(rng, rng.choice([4, 30, 120, 300])).split()
        for _ in range(rng.randint(1, 25)):  # some copies are close to the original, some only to each other
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = prose(rng, 1)
            texts.append(" ".join(copy))
    docs = odd_documents(spark, texts)
    rows = docs.where("doc_id is not null").select("doc_id", "text").distinct().collect()
    sets = {r["doc_id"]: _shingles(r["text"]) for r in rows}
    label = {i: i for i in sets}
    find = lambda i: i if label[i] == i else find(label[i])
    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and sets[j]:
                both = len(sets[i] & sets[j])
                if 100 * both >= 85 * (len(sets[i]) + len(sets[j]) - both):
                    a, b = sorted((find(i), find(j)))
                    label[b] = a
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        if r["doc_id"] is not None:
            assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), find(r["doc_id"]))
            assert r["kept"] == (r["doc_id"] == r["component_id"])


def test_copies_are_found_among_pages_with_one_template(spark):
    """Pages share 140 words and have 60 of their own; every tenth has a copy with one other word."""
    template = [f"t{i}" for i in range(140)]
    rows = []
    for i in range(600):
        own = [f"p{i}w{j}" for j in range(60)]
        rows.append((2 * i, " ".join(template + own)))
        if i % 10 == 0:
            rows.append((2 * i + 1, " ".join(template + own[:i // 10] + ["changed"] + own[i // 10 + 1:])))
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i - i % 2 for i, _ in rows}


def test_pipeline_drops_copies_from_a_similarity_of_80_percent(spark):
    rows = []
    for i, words in enumerate([54, 45]):  # one changed word leaves 45 of 55 shingles (82 %), and 36 of 46 (78 %)
        text = [f"{i}w{j}" for j in range(words)]
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(text[:20] + ["changed"] + text[21:]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert sorted(r["doc_id"] for r in kept) == [0, 2, 3]


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = random.Random(8)
    texts = [prose(rng, rng.randint(1, 60)) for _ in range(1500)]
    texts += texts[:300] + ["the same text"] * 200
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(
        spark.createDataFrame([(9000, None), (9001, ""), (9001, "")], "doc_id long, text string"))
    rows = sharding.balanced_shards(docs).collect()
    sizes, places, by_text = collections.Counter(), collections.defaultdict(list), collections.defaultdict(set)
    for r in rows:
        sizes[r["shard"]] += r["size"]
        places[r["shard"]].append(r["slot"])
        by_text[r["text_crc32"]].add(r["shard"])
    assert sorted(sizes) == list(range(16)) and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(v) == list(range(len(v))) for v in places.values())
    assert all(len(v) == 1 for v in by_text.values()) and len(rows) == docs.count()


@pytest.mark.parametrize("large", [[1 / 3], [1 / 2], [0.4, 0.3, 0.05]])
def test_items_above_a_fair_share_leave_no_shard_empty(large):
    rng = random.Random(14)
    small = [rng.randint(1, 60) for _ in range(4000)]
    sizes = small + [int(share * sum(small) / (1 - sum(large))) for share in large]
    used = collections.Counter()
    for size, shard in zip(sizes, sharding.fill_shards(sizes, 16)):
        used[shard] += size
    assert sorted(used) == list(range(16))
    others = sorted(used.values())[:16 - len(large)]
    assert max(others) < 1.01 * min(others)


def test_best_fit_takes_the_tightest_bin():
    rng = random.Random(9)
    for _ in range(50):
        sizes, capacity = [rng.randint(1, 60) for _ in range(80)], rng.randint(60, 200)
        rooms, want = [], {}
        for i in sorted(range(80), key=lambda i: (-sizes[i], i)):
            fitting = [r for r in rooms if r >= sizes[i]]
            want[i] = min(fitting) if fitting else capacity
            if fitting:
                rooms.remove(min(fitting))
            rooms.append(want[i] - sizes[i])
        used = collections.Counter()
        for i, b in enumerate(sharding.best_fit(sizes, capacity)):
            used[b] += sizes[i]
        assert sorted(capacity - u for u in used.values()) == sorted(rooms)


def _ids(text, end):
    tokenizer = Tokenizer.from_file(WORD_BPE)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def test_packing_loses_nothing_and_pads_little(spark):
    rng = random.Random(10)
    docs = odd_documents(spark, [prose(rng, int(rng.expovariate(1 / 150)) + 1) for _ in range(300)])
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = packing.pack(docs, WORD_BPE).collect()
    sequences, covered = collections.defaultdict(list), collections.Counter()
    for r in rows:
        ids = _ids(texts[r["doc_id"]], 0) if r["doc_tokens"] < 20_000 else None
        if ids:
            piece = ids[r["start"]:r["start"] + r["length"]]
            assert (len(ids), len(piece)) == (r["doc_tokens"], r["length"])
            assert zlib.crc32(np.array(piece, "<u4").tobytes()) == r["ids_crc32"]
        covered[r["doc_id"]] += r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1024
    assert covered[0] == 2 * len(_ids(texts[0], 0))  # a repeated row is packed twice
    assert sum(covered.values()) > 0.98 * 1024 * len(sequences)


def test_encoder_forgets_rare_pieces_and_keeps_frequent_ones(monkeypatch):
    learned, learn = collections.Counter(), tokens._learn

    def counted(tokenizer, known, pieces, kind):
        learned.update(pieces)
        learn(tokenizer, known, pieces, kind)

    monkeypatch.setattr(tokens, "_learn", counted)
    tokens._encoder.cache_clear()
    for i in range(8):
        # Words made up for the test, each of them once.
        rare = ["".join(chr(97 + n // 26**k % 26) for k in range(4)) + "q" for n in range(i * 40_000, (i + 1) * 40_000)]
        text = "so the " + " ".join(rare)
        ids, _ = tokens.encode(pa.array([text]), WORD_BPE, 1, remembered=250_000)
        assert len(tokens._encoder(WORD_BPE)[1]) <= 250_000
    assert ids.tolist() == _ids(text, 1)
    assert len(learned) > 300_000 and learned[" the"] == 1


def test_kept_text_goes_to_the_workers_once(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None), (3, "")], "doc_id long, text string")
    size = lambda t: [pa.array([len(x or "") for x in t.to_pylist()], pa.int64())]
    whole, named = per_text(docs, size, "n long"), per_text(docs, size, "n long", keep=["doc_id"])
    assert sorted((r["row"]["doc_id"], r["row"]["text"], r["n"]) for r in whole.collect()) == [(1, "one two", 7), (2, None, 0), (3, "", 0)]
    assert sorted((r["row"]["doc_id"], r["n"]) for r in named.collect()) == [(1, 7), (2, 0), (3, 0)]
    sent = lambda df: df._jdf.queryExecution().analyzed().children().head().output().size()
    assert (sent(whole), sent(named)) == (1, 2)


def test_fullest_choice_equals_trying_all():
    rng = random.Random(11)
    for _ in range(60):
        counts, room = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(5)}, rng.randint(1, 80)
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        chosen = packing.fullest(counts, room)
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= room)
        assert all(n <= counts[k] for k, n in chosen.items())


def test_token_files_round_trip(spark, tmp_path):
    rng = random.Random(12)
    docs = odd_documents(spark, [prose(rng, rng.randint(1, 300)) for _ in range(200)])
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    files = token_files.write_token_files(docs.repartition(5), f"file://{tmp_path}/tokens", WORD_BPE)
    rows = token_files.read_token_files(files).orderBy("start").collect()
    assert [r["id"] for r in rows] == [r[0] for r in docs.select("doc_id").orderBy("doc_id").collect()]
    at = 0
    for r in rows:
        assert r["start"] == at
        at += r["n_tokens"]
        if r["n_tokens"] < 20_000:
            ids = _ids(texts[r["id"]], 1)
            assert (r["n_tokens"], r["ids_crc32"]) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_classifiers_on_held_out_texts(spark):
    # The insults, and what counts as junk, are made up for the test.
    rng = random.Random(13)
    rows, labels = [], []
    for i in range(900):
        words, kind = prose(rng, rng.randint(20, 120)).split(), i % 3
        if kind == 0:
            words = [w + rng.choice(["###", "$$$", "|"]) for w in words]
        if kind == 1:
            words[rng.randrange(len(words))] = rng.choice(["blockhead", "dunce", "nitwit"])
        rows.append(" ".join(words))
        labels.append((i, kind))
    docs = odd_documents(spark, rows)
    known = spark.createDataFrame(labels + [(None, 1), (5, None)], "doc_id long, kind int").where("doc_id % 5 != 0 or doc_id is null")
    kinds = dict(labels)
    graded = quality.grade_documents(docs, known, F.col("kind")).select("row.doc_id", "kept", "tail").collect()
    toxic = toxicity.score_toxicity(docs, known, (F.col("kind") == 1).cast("int")).select("row.doc_id", "score").collect()
    assert len(graded) == len(toxic) == docs.count()
    held = lambda out: [r for r in out if r["doc_id"] in kinds and r["doc_id"] % 5 == 0]
    assert np.mean([r["kept"] == (kinds[r["doc_id"]] > 0) for r in held(graded)]) > 0.95
    assert np.mean([(r["score"] >= 0.5) == (kinds[r["doc_id"]] == 1) for r in held(toxic)]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in toxic)


def test_network_gradient_matches_differences():
    rng = np.random.default_rng(3)
    net = toxicity.Network()
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    x, there = rng.standard_normal((7, 5, toxicity.INPUTS)), rng.random((7, 5)) < 0.8
    there[0] = True
    label, weight = rng.integers(0, 2, 5), np.full(5, 0.2)

    def loss():
        z = net.forward(x, there)
        return (weight * (np.logaddexp(0, z) - label * z)).sum()

    grad = net.gradient(x, there, label, weight)
    for name, value in net.p.items():
        at = tuple(rng.integers(0, n) for n in value.shape)
        keep, step = value[at], 1e-4
        value[at] = keep + step
        up = loss()
        value[at] = keep - step
        down = loss()
        value[at] = keep
        assert grad[name][at] == pytest.approx((up - down) / (2 * step), abs=2e-4), name


@pytest.mark.parametrize("job", [
    near_duplicates.near_duplicates, sharding.balanced_shards, lambda d: packing.pack(d, WORD_BPE),
    lambda d: quality.grade_documents(d, d.selectExpr("doc_id", "1 grade"), F.col("grade")),
    lambda d: toxicity.score_toxicity(d, d.selectExpr("doc_id", "1 toxic"), F.col("toxic"))])
def test_empty_tables(spark, job):
    assert job(empty_documents(spark)).count() == 0
