"""Tests for message encoding, decoding and transport. All payloads, including the corrupted ones, are synthetic."""

from datetime import timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_same_rows, timestamp_at, make_payload, to_tuples
from tollcast.operators.messages import (
    decode,
    encode,
    profile_payload_fields,
    validate_messages,
)
from tollcast.schemas import REPORT_SCHEMA, REPORT_COLUMNS
from tollcast.session import literal_frame
from tollcast.sources.topic import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)

OUTGOING_SCHEMA = "payload binary, headers map<string, string>"
KAFKA_RECORDS_SCHEMA = "value binary, partition int, offset bigint, timestamp timestamp, headers array<struct<key string, value binary>>"

TEXT_STRATEGY = (
    st.none()
    | st.text()
    | st.sampled_from(["NaN", '"NaN"', "a NaN", "null", '"}', "\\"])
)
INT_STRATEGY = st.none() | st.integers(-(2**31), 2**31 - 1)


@pytest.fixture
def messages(frame):
    return lambda payloads: frame(
        [(timestamp_at(), payload) for payload in payloads],
        "appended_at timestamp_ntz, payload binary",
    )


def test_decode_requires_single_complete_json_object(messages):
    malformed = [
        None,
        b"",
        b" ",
        b"null",
        b"7",
        b'"text"',
        b"[]",
        b"[{}]",
        b"NaN",
        b"{}{}",
        b"{},{}",
        b"{} tail",
    ]
    malformed += [
        b'{"Entity": "A"',
        b'{"Entity": "A",}',
        b"{'Entity': 'A'}",
        b'{Entity: "A"}',
        b'{"Entity": "\xff"}',
    ]
    malformed += [
        b'{"Year": 007}',
        b'{"Year": Infinity}',
        b'{"Year": -NaN}',
        b'{"Note": [1, }',
        b'{"Entity": "a\nb"}',
    ]
    malformed += [
        b'{"Entity": "\\x"}',
        b'{"Note": "\\x"}',
        b'{"Year": tru}',
        b'{"Entity": "A"},{"timestamp":"end"}]}',
    ]
    malformed += [
        b"{1234567890123456789: 1}",
        b'{"Year": 01234567890123456789}',
        b'{"Year": 1234567890123456789.}',
    ]
    well_formed = [
        b"{}",
        b" {}\r\n",
        b'{"Note": [NaN, {"deep": null}]}',
        b'{"error": "x", "items": []}',
    ]
    well_formed += [
        b'{"Year": {"a": 1, "a": 2}}',
        b'{"Year": 1e999}',
        b'{"Year": 1' + b"0" * 50 + b"}",
    ]
    decoded_df = decode(messages(malformed + well_formed)).select(
        "payload", "malformed", *REPORT_COLUMNS, "stamp"
    )
    assert_same_rows(
        decoded_df,
        [
            (payload, payload in malformed, *[None] * 5)
            for payload in malformed + well_formed
        ],
    )


def test_invalid_number_nulls_only_its_own_field(messages):
    cases = {
        "5": 5,
        "5.0": 5,
        "5.000": 5,
        "5e1": 50,
        "-0": 0,
        "2147483647": 2**31 - 1,
        "-2147483648.0": -(2**31),
    }
    cases |= dict.fromkeys(
        ['"5"', "5.5", "2147483648", "NaN", "null", "true", "[5]", '{"n": 5}', '"NaN"']
    )
    cases |= dict.fromkeys(
        [
            "1990.0000000000000001",
            "1e-400",
            "-1E+400",
            "7" * 1200,
            '"5.0000000000000000"',
        ]
    )
    cases |= {
        "5." + "0" * 1200: 5,
        "0e999": 0,
        "-5" + "0" * 30 + "e-30": -5,
        "2147483647.000000": 2**31 - 1,
    }
    deaths_by_payload = {
        make_payload(deaths="?").replace(b'"?"', text.encode()): value
        for text, value in cases.items()
    }
    decoded_df = decode(messages(deaths_by_payload)).select(
        "payload", "malformed", *REPORT_COLUMNS
    )
    assert_same_rows(
        decoded_df,
        [
            (payload, False, "Aland", "ALA", 2000, value)
            for payload, value in deaths_by_payload.items()
        ],
    )


def test_decode_matches_field_names_exactly_and_preserves_text(messages):
    entity_by_payload = {
        b'{"Entity": " \\u00c9 \\ud842\\udfb7 "}': " É \U00020bb7 ",
        b'{"Entity": "NaN \\" NaN", "Code": NaN}': 'NaN " NaN',
        b'{"Entity": "first", "Entity": "last"}': "last",
        b'{"Entity": 12}': "12",
        b'{"Entity": 1234567890123456789012}': "1234567890123456789012",
        b'{"Entity": "1234567890123456789, 1e999]"}': "1234567890123456789, 1e999]",
        b'{"Entity": ""}': "",
        b'{"Entity": NaN}': None,
        b'{"entity": "lower case"}': None,
        b'{"Extra": {"Entity": "nested"}}': None,
    }
    assert_same_rows(
        decode(messages(entity_by_payload)).select("payload", "entity"),
        entity_by_payload.items(),
    )


def test_validation_reports_first_matching_rejection_reason(messages):
    reason_by_payload = {
        b"not json": "malformed",
        make_payload(entity=None, year=None): "no_entity",
        make_payload(year="2000", deaths=None): "bad_year",
        make_payload(entity="x" * 101, deaths=0.5): "bad_deaths",
        make_payload(code="x" * 11): "too_long",
        make_payload(entity="\U00020bb7" * 100, code=None, year=-15, deaths=-1): None,
    }
    assert_same_rows(
        validate_messages(messages(reason_by_payload)).select("payload", "reason"),
        reason_by_payload.items(),
    )
    assert (
        validate_messages(messages([make_payload(code=None)]), code_required=True)
        .first()
        .reason
        == "no_code"
    )


def test_payload_profile_distinguishes_all_value_types(messages):
    kinds = {
        '"5"': "string",
        '"nan"': "string",
        '"{"': "string",
        "-5": "integer",
        "1" + "0" * 30: "integer",
    }
    kinds |= {
        "5.0": "decimal",
        "5e0": "decimal",
        "NaN": "nan",
        "null": "null",
        "true": "boolean",
    }
    kinds |= {
        '{"inner": 1}': "object",
        "[]": "array",
        "7" * 1200: "integer",
        "0." + "7" * 1200: "decimal",
    }
    json_fields = ", ".join(
        f'"key {index}": {value}' for index, value in enumerate(kinds)
    )
    profile_df = profile_payload_fields(
        messages([f"{{{json_fields}}}".encode()] * 2 + [b"{}", b'{"cut": 1'])
    )
    expected = [(f"key {index}", kind, 2) for index, kind in enumerate(kinds.values())]
    assert_same_rows(profile_df.select("field_name", "kind", "message_count"), expected)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    reports=st.lists(
        st.tuples(TEXT_STRATEGY, TEXT_STRATEGY, INT_STRATEGY, INT_STRATEGY), min_size=20
    )
)
def test_encode_decode_round_trip(spark, reports):
    reports_df = literal_frame(
        spark,
        [(*report, timestamp_at()) for report in reports],
        f"{REPORT_SCHEMA}, sent_at timestamp_ntz",
    )
    decoded_df = decode(encode(reports_df, F.col("sent_at"), ["year"])).select(
        *REPORT_COLUMNS, "stamp", "malformed"
    )
    assert_same_rows(
        decoded_df,
        [(*report, "2024-03-04T00:00:00.000000", False) for report in reports],
    )


def test_folder_topic_assigns_stable_unique_ids_and_offsets(spark, frame, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    duplicates_df = frame([(b"same", {"from": "test"})] * 6, OUTGOING_SCHEMA)
    topic.publish(duplicates_df, "first")
    initial_rows = set(
        to_tuples(topic.read().select("message_id", "partition_no", "partition_offset"))
    )
    topic.publish(duplicates_df, "first")
    topic.publish(duplicates_df, "second")
    final_rows = to_tuples(
        topic.read().select("message_id", "partition_no", "partition_offset")
    )
    assert initial_rows < set(final_rows)
    assert (
        len({row[0] for row in final_rows})
        == len({row[1:] for row in final_rows})
        == len(final_rows)
        == 12
    )


def test_messages_convert_to_and_from_kafka_connector_schema(frame):
    outgoing_record = to_kafka_records(
        frame([(b"body", {"file_name": "é.csv"})], OUTGOING_SCHEMA)
    ).first()
    assert outgoing_record.asDict() == {
        "value": b"body",
        "headers": [("file_name", "é.csv".encode())],
    }

    appended_at = timestamp_at().replace(tzinfo=timezone.utc)
    duplicate_headers = [("a", b"1"), ("a", b"2")]
    records_df = frame(
        [
            (b"body", 0, 5, appended_at, None),
            (None, 1, 5, appended_at, duplicate_headers),
        ],
        KAFKA_RECORDS_SCHEMA,
    )
    expected = [
        (5, 0, 5, timestamp_at(), b"body", None),
        (2**47 + 5, 1, 5, timestamp_at(), None, [("a", "1")]),
    ]
    assert_same_rows(from_kafka_records(records_df), expected)


def test_kafka_topic_uses_earliest_offsets_and_session_options(spark, set_conf):
    set_conf("spark.tollcast.topic.maxOffsetsPerTrigger", 500)
    topic = open_topic(spark, "kafka://a.example:9092,b.example:9092/reports")
    assert isinstance(topic, KafkaTopic)
    common_options = {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "maxOffsetsPerTrigger": "500",
    }
    assert (
        topic.reader_options.items()
        >= {
            **common_options,
            "subscribe": "reports",
            "startingOffsets": "earliest",
        }.items()
    )
    assert (
        topic.writer_options.items() >= {**common_options, "topic": "reports"}.items()
    )
    with pytest.raises(ValueError, match="Expected kafka://"):
        open_topic(spark, "kafka://a.example:9092")
