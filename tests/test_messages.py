"""Tests for message formats and topics. The payloads are synthetic, and many are deliberately malformed."""

import json
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from starsift import schemas
from starsift.jobs import publish
from starsift.operators import messages
from starsift.plans import replay
from starsift.sources.tables import TableFormat, table_path
from starsift.sources.topics import ArchivedTopic, FolderTopic, KafkaTopic, open_topic
from tests import awkward
from tests.helpers import get_data_file_mtimes, make_df, records, to_sorted_tuples


def _parse_json_object(payload: bytes | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(payload.decode(), parse_constant=reject_constant)
    except (AttributeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _make_corrupt_payloads(count: int) -> list[bytes]:
    rng = random.Random(3)
    valid_payload = json.dumps(
        {"id": "1", "order": 2, "extra": [{"a": None}], "text": 'say "hi"\n'}
    ).encode()
    fragments = [
        b"",
        b"{",
        b"}",
        b"[",
        b"]",
        b",",
        b":",
        b'"',
        b"\\",
        b" ",
        b"null",
        b",null]",
        b"NaN",
        b"\xff",
        valid_payload,
    ]
    positions = [
        rng.choice([0, len(valid_payload), rng.randrange(len(valid_payload))])
        for _ in range(count)
    ]
    return [
        valid_payload[:pos]
        + rng.choice(fragments)
        + valid_payload[pos + rng.randrange(3) :]
        for pos in positions
    ]


def test_only_single_json_objects_are_readable(spark):
    payloads = (
        awkward.MALFORMED_PAYLOADS
        + awkward.EDGE_CASE_PAYLOADS
        + _make_corrupt_payloads(3000)
    )
    topic = make_df(
        spark,
        [(n, awkward.START, payload) for n, payload in enumerate(payloads)],
        schemas.TOPIC,
    )
    decoded = records(messages.decode_messages(topic))
    assert len(decoded) == len(payloads)
    for row in decoded:
        expected = _parse_json_object(row["payload"])
        assert row["readable"] == (expected is not None), row["payload"]
        assert row["message_text"] == (expected or {}).get("text") or not isinstance(
            expected["text"], str
        )


def test_non_string_values_decode_as_json_text(spark):
    values = ["7", "-0.25", "true", '[1,{"a":null}]', "4.50", "1e2"]
    topic = make_df(
        spark,
        [(n, f'{{"text": {value}}}'.encode()) for n, value in enumerate(values)],
        "n int, payload binary",
    )
    # Spark's JSON parser normalizes numbers with a fraction or an exponent to their shortest float representation.
    expected = [*values[:4], "4.5", "100.0"]
    assert [
        text
        for _, text in to_sorted_tuples(
            messages.decode_messages(topic).select("n", "message_text")
        )
    ] == expected


def test_replay_orders_messages_by_sequence_number(spark, tmp_path):
    rows = [
        (n, "text", 0.0, "P", "1")
        for n in random.Random(2).sample(range(-50, 450), 500)
    ]
    make_df(spark, rows, schemas.TEST_SET).repartition(4).write.parquet(
        table_path(str(tmp_path), "test_set")
    )
    assert [
        row.seq_no for row in replay.replay_order(spark, str(tmp_path)).collect()
    ] == list(range(-50, 450))


def _holdout(spark, tmp_path, count):
    rows = [(n, f"text {n}", float(n % 3), "P", "1") for n in range(count)]
    random.Random(1).shuffle(rows)
    make_df(spark, rows, schemas.TEST_SET).write.parquet(
        table_path(str(tmp_path), "test_set")
    )
    return str(tmp_path)


def test_messages_are_sorted_within_each_topic_file(spark, tmp_path):
    assert publish.publish_holdout(
        spark, _holdout(spark, tmp_path, 500), f"{tmp_path}/topic"
    )
    published_seq_nos = []
    for name in get_data_file_mtimes(tmp_path / "topic"):
        seq_nos = [
            int(json.loads(line)["order"])
            for line in (tmp_path / "topic" / name).open()
        ]
        assert seq_nos == sorted(seq_nos)
        published_seq_nos += seq_nos
    assert sorted(published_seq_nos) == list(range(500))


def test_messages_are_sorted_within_each_kafka_partition(spark, tmp_path):
    holdout = spark.read.parquet(table_path(_holdout(spark, tmp_path, 500), "test_set"))
    kafka_records = KafkaTopic(spark, "broker:9092", "reviews", 3).records(
        messages.encode_holdout(holdout), "seq_no"
    )
    seq_nos_by_partition = defaultdict(list)
    tasks_by_partition = defaultdict(set)
    for value, partition, task in kafka_records.select(
        "*", spark_partition_id()
    ).collect():
        seq_nos_by_partition[partition].append(int(json.loads(value)["order"]))
        tasks_by_partition[partition].add(task)
    assert seq_nos_by_partition == {
        partition: list(range(partition, 500, 3)) for partition in range(3)
    }
    assert all(len(tasks) == 1 for tasks in tasks_by_partition.values())


def test_kafka_write_never_defaults_to_single_task(spark):
    topic = KafkaTopic(spark, "broker:9092", "reviews")
    payload_df = spark.range(8, numPartitions=4).selectExpr("id", "'m' AS payload")
    assert (
        topic.records(payload_df).select(spark_partition_id()).distinct().count() == 4
    )
    with pytest.raises(ValueError, match="partitions"):
        topic.records(payload_df, "id")


def test_kafka_message_is_identified_by_partition_and_offset(spark):
    rows = [(partition, 7, awkward.START, b"m") for partition in (0, 1)]
    received = KafkaTopic.messages(
        make_df(
            spark,
            rows,
            "partition int, offset bigint, timestamp timestamp, value binary",
        )
    )
    assert to_sorted_tuples(received.select("message_partition", "message_offset")) == [
        ("0", 7),
        ("1", 7),
    ]


def test_publish_skips_missing_or_empty_holdout(spark, empty_dir, tmp_path):
    for holdout_dir in (f"{tmp_path}/not_written", empty_dir):
        assert not publish.publish_holdout(spark, holdout_dir, f"{tmp_path}/topic")
    assert not (tmp_path / "topic").exists()


def test_republish_appends_missing_messages_to_topic(spark, tmp_path):
    holdout_dir = _holdout(spark, tmp_path, 4)
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    publish.publish_holdout(spark, holdout_dir, topic)
    stored = [
        (n, "", score, "positif", 2, awkward.START)
        for n, score in [(0, None), (1, "1"), (1, "1"), (9, "2")]
    ]
    make_df(spark, stored, schemas.STREAMING_PREDICTIONS).write.parquet(
        f"{tmp_path}/stored"
    )
    publish.republish_missing(spark, holdout_dir, f"{tmp_path}/stored", topic)
    assert to_sorted_tuples(
        messages.decode_messages(topic.read()).select("seq_no")
    ) == list(zip([0, 0, 1, 2, 2, 3, 3]))


def test_folder_topic_publish_is_idempotent_per_delivery_name(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    for name in ("first", "first", "second"):
        topic.publish(make_df(spark, [(name,)], "payload string"), once_as=name)
    assert to_sorted_tuples(topic.read().select("payload")) == [
        (b"first",),
        (b"second",),
    ]


def test_open_topic_infers_type_and_options_from_uri(spark):
    assert open_topic(spark, "kafka://a:1,b:2/reviews?partitions=6") == KafkaTopic(
        spark, "a:1,b:2", "reviews", 6
    )
    assert open_topic(spark, "s3a://data/topic.parquet/") == ArchivedTopic(
        spark, "s3a://data/topic.parquet/"
    )
    assert open_topic(spark, "kafka://a:1/r?kafka.security.protocol=SSL").options == {
        "kafka.security.protocol": "SSL"
    }
    assert open_topic(spark, "/t.orc?compression=zlib").table_format == TableFormat(
        "orc", {"compression": "zlib"}
    )
    assert open_topic(spark, "/data/topic") == FolderTopic(spark, "/data/topic")
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://a:1")
