"""Tests for message decoding, encoding and publishing. All payloads, valid or not, are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from roadpulse.operators import feed, messages
from roadpulse.plans import intake
from roadpulse.sources import layouts
from roadpulse.sources.datasets import SCHEMAS, read_dataset
from roadpulse.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests.compare import assert_same_rows, collect_spark_rows
from tests.made_up import BAD_PAYLOADS, at, payload


def make_messages_df(spark, payloads):
    rows = [(message_id, None, at(), text) for message_id, text in enumerate(payloads)]
    return spark.createDataFrame(rows, SCHEMAS["speed_messages"])


def decoded(spark, payloads):
    rows = (
        messages.parse_and_validate_messages(make_messages_df(spark, payloads))
        .orderBy("message_id")
        .collect()
    )
    return [row.reason or (row.monitor_id, row.speed) for row in rows]


def decode_in_python(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        fields = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return "not_json"
    if not isinstance(fields, dict):
        return "not_json"
    monitor_id, speed = (
        (
            value
            if isinstance(value, str | None)
            else json.dumps(value, separators=(",", ":"))
        )
        for value in (fields.get("monitor_id"), fields.get("speed"))
    )
    if not monitor_id:
        return "no_monitor"
    if speed is None:
        return "no_speed"
    if not re.fullmatch(" *[+-]?[0-9]+ *", speed) or int(speed) not in range(
        -(2**31), 2**31
    ):
        return "bad_speed"
    return "negative_speed" if int(speed) < 0 else (monitor_id, int(speed))


def test_decodes_valid_noncanonical_payloads(spark):
    cases = {
        '{"speed":"007","monitor_id":"0000","lane":"2"}': ("0000", 7),
        '{"monitor_id":5,"speed":42}': ("5", 42),
        '{"monitor_id":" ","speed":" +50 "}': (" ", 50),
        '{"monitor_id":"a","speed":"-0"}': ("a", 0),
        '{"monitor_id":"a","speed":"0000000000002147483647"}': ("a", 2**31 - 1),
        '{"monitor_id":"\\u0061","sp\\u0065ed":"1"}': ("a", 1),
        '{"monitor_id":"a","speed":null,"speed":"3","monitor_id":"b"}': ("b", 3),
        '\t{ "monitor_id" : "a" , "speed" : "4", "x":{"speed":"9"} }\r\n': ("a", 4),
    }
    assert decoded(spark, cases) == list(cases.values())


def test_decoding_matches_strict_parser_on_fuzzed_payloads(spark):
    rng = random.Random(1)
    tokens = [
        *'{}[]":, \\\n\t0-+.e',
        "null",
        "NaN",
        '"speed":',
        ',"speed":"9"',
        ',"x":[1]',
        "",
    ]
    payloads = list(BAD_PAYLOADS)
    for _ in range(6000):
        text = rng.choice([payload("0005", 50), '{"speed":7,"monitor_id":"a"}'])
        for _ in range(rng.randint(1, 3)):
            position = rng.choice(
                [0, len(text) - 1, len(text), rng.randrange(len(text))]
            )
            text = (
                text[:position]
                + rng.choice(tokens)
                + text[position + rng.randint(0, 1) :]
            )
        payloads.append(text)
    for text, actual in zip(payloads, decoded(spark, payloads), strict=True):
        assert actual == decode_in_python(text), text


def test_duplicate_field_is_counted_once_using_last_value(spark):
    counts_df = feed.field_counts(
        make_messages_df(spark, ['{"a":1,"b":null,"a":null,"b":2}', '{"A":1}'])
    )
    assert_same_rows(
        counts_df.select("field_name", "n_messages", "n_null").collect(),
        [("a", 1, 1), ("b", 1, 0), ("A", 1, 0)],
    )


def test_strict_mode_fails_only_on_an_invalid_message(spark, warehouse):
    valid_df = make_messages_df(spark, [payload("a", 1)])
    mixed_df = make_messages_df(spark, [payload("a", 1), "{}"])
    assert intake.quarantine_messages(valid_df, warehouse, strict=True).read().isEmpty()
    assert messages.valid_messages(valid_df, strict=True).count() == 1
    with pytest.raises(Exception, match="invalid message 1: no_monitor"):
        intake.quarantine_messages(mixed_df, warehouse, strict=True)
    with pytest.raises(Exception, match="invalid message 1: no_monitor"):
        messages.valid_messages(mixed_df, strict=True).count()


def test_every_reading_is_published_intact_or_quarantined(spark, odd_dir, warehouse):
    archive_df = read_dataset(spark, odd_dir, "speed_readings")
    topic = FolderTopic(warehouse.path("topic"))
    intake.publish_archive(archive_df, topic, warehouse)
    received_df = messages.valid_messages(topic.read(spark), strict=True)
    valid_rows = archive_df.filter(
        "monitor_id != '' AND ts IS NOT NULL AND speed >= 0"
    ).collect()
    assert_same_rows(
        received_df.select("monitor_id", "sent_at", "speed").collect(),
        [(monitor_id.rjust(4, "0"), ts, speed) for monitor_id, ts, speed in valid_rows],
    )
    n_quarantined = (
        warehouse.table(layouts.INVALID_READINGS)
        .read()
        .agg(F.sum("n_copies"))
        .first()[0]
    )
    assert len(valid_rows) + n_quarantined == archive_df.count()
    assert received_df.select("message_id").distinct().count() == len(valid_rows)


def test_kafka_records_have_no_key_and_preserve_send_time(spark):
    topic = open_topic("kafka://one:9092,two:9092/speeds?maxOffsetsPerTrigger=10")
    assert topic == KafkaTopic(
        "one:9092,two:9092", "speeds", {"maxOffsetsPerTrigger": "10"}
    )
    rows = [(at(0, 0.5), "é"), (None, "b")]
    sent_df = spark.createDataFrame(rows, "sent_at timestamp, payload string")
    records_df = topic.records(sent_df)
    assert records_df.columns == ["value", "headers"]
    broker_fields = {
        "partition": F.ascii("value"),
        "offset": lit(7),
        "timestamp": lit(at(1)),
    }
    first, second = collect_spark_rows(
        topic.messages(records_df.withColumns(broker_fields))
    )
    assert (first["sent_at"], first["received_at"], first["payload"]) == (
        at(0, 0.5),
        at(1),
        "é",
    )
    assert second["sent_at"] is None and second["message_id"] != first["message_id"]
