"""Message folders read from their latest offsets, and topics rewritten under a newer schema."""

import json

import pytest
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.operators import messages as M
from candlewick.plans import messages as MP
from candlewick.plans import streams as S
from candlewick.sources import registry as R
from candlewick.sources.tables import schema_registry, trade_messages
from candlewick.sources.topic import stream_topic, write_topic
from candlewick.streaming import jobs as J

POSITION = ["topic_partition", "topic_offset"]


def _equal(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("most", [None, 150])
def test_latest_start_reads_what_comes_later_once(spark, sf_small, tmp_path, most):
    topic, root = str(tmp_path / "topic"), str(tmp_path / "job")
    cuts = (trade_messages(spark, sf_small).groupBy("topic_partition")
            .agg(F.expr("percentile(topic_offset, array(0.3, 0.6))").alias("cut")))
    messages = trade_messages(spark, sf_small).join(cuts, "topic_partition").withColumn(
        "step", F.when(F.col("topic_partition") == 3, 1)  # a partition that is empty at first
        .when(F.col("topic_offset") <= F.col("cut")[0], 0).when(F.col("topic_offset") <= F.col("cut")[1], 1).otherwise(2)).cache()
    for step in range(3):
        write_topic(messages.where(F.col("step") == step).select(schemas.MESSAGES.names), topic)
        got = S.trades_from_latest(spark, topic, sf_small, root, run=max(step, 1), max_messages=most)
    want = (MP.trade_decode(spark, sf_small).join(messages.where("step > 0").select(*POSITION, F.col("step").alias("run")), POSITION)
            .select(got.columns))
    assert want.count() > 300
    _equal(got, want)


def test_latest_start_needs_a_folder_for_positions(spark, tmp_path):
    with pytest.raises(ValueError, match="positions"):
        stream_topic(spark, str(tmp_path), starting="latest")


def test_slices_hold_each_message_once_and_no_more_than_asked(spark, sf_small):
    messages = trade_messages(spark, sf_small)
    sizes = [part.count() for part in J.in_slices(messages, 100)]
    assert max(sizes) <= 100 and sum(sizes) == messages.count()
    assert list(J.in_slices(messages.limit(0), 100)) == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_upgraded_topic_reads_the_same(spark, sf_small, folder):
    folder = sf_small.replace("sf0.001", folder)
    registry = schema_registry(spark, folder)
    versions = R.subject_schemas(registry, MP.TRADE_SUBJECT)
    upgraded = MP.topic_schema_upgrade(spark, folder)
    before = MP.decode_by_schema_id(spark, folder)
    after = M.decode_by_header(upgraded, versions, [*schemas.TRADE_FIELDS, "trade_id"])
    assert after.where("reason IS NOT NULL OR schema_id != 7").isEmpty()
    _equal(after.select(before.drop("schema_id").columns), before.drop("schema_id"))
    kept = before.where("schema_id = 7").select(*POSITION).join(trade_messages(spark, folder), POSITION).select(*POSITION, "value")
    assert kept.exceptAll(upgraded).isEmpty()


def test_new_fields_get_their_default_or_stop_the_upgrade(spark):
    def schema(*more):
        return json.dumps({"type": "record", "name": "R", "fields": [{"name": "a", "type": "long"}, *more]})

    old, _ = M.encode_records(spark.createDataFrame([(5,)], "a long"), schema(), 1)
    versions = {1: schema(), 2: schema({"name": "b", "type": "long", "default": 9})}
    decoded = M.decode_by_header(old.select("value"), versions, ["a", "b"])
    value = M.upgrade_messages(decoded, versions, 2).first()["value"]
    assert bytes(value) == bytes([0, 0, 0, 0, 2, 10, 18])
    versions[2] = schema({"name": "b", "type": "long"})
    with pytest.raises(ValueError, match="default"):
        M.upgrade_messages(decoded, versions, 2)
