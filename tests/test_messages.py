"""Test message decoding and encoding. All messages and responses, valid or not, are synthetic."""

import json
import random
from collections import Counter

from pyspark.sql.functions import col

from nadirflow.analytics.messages import decode
from nadirflow.analytics.polls import normalized_polls
from nadirflow.analytics.topic_audit import field_usage
from nadirflow.plans import ingestion
from nadirflow.sources.tables import MESSAGES, POLLS, POSITIONS
from tests.builders import (
    NOW,
    make_response_body,
    make_dataframe,
    make_message,
    make_poll,
    read_rows,
    make_reading_payload,
)
from tests.comparing import collect_sorted_rows


def make_messages_df(spark, payloads):
    return make_dataframe(
        spark,
        MESSAGES,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
    )


def parse_strict_json_object(payload: bytes) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(payload.decode(), parse_constant=reject_constant)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def make_fuzzed_payloads(count: int) -> list[bytes]:
    """Generate payloads by applying up to two random mutations to a valid message."""
    rng = random.Random(5)
    valid_payloads = (
        make_reading_payload(7, NOW),
        make_reading_payload(
            -7,
            1,
            name='a"}\\ é',
            latitude=1e-7,
            altitude=408,
            extra={"id": [1, {"x": None}]},
        ),
        b' {"timestamp":5,"id":0,"visibility":"s","velocity":[1,2],"name":{"a":true}}\n',
    )
    tokens = [bytes([byte]) for byte in b"{}[]\",:\\ \t\n0-+.eE'\x00\xff"]
    tokens += [b"", b"null", b"NaN", b"{}", b"},{", b"//", b"9" * 45]
    payloads = []
    for _ in range(count):
        payload = rng.choice(valid_payloads)
        for _ in range(rng.randrange(3)):
            idx = rng.choice((0, len(payload), *rng.choices(range(len(payload)), k=8)))
            payload = (
                payload[:idx] + rng.choice(tokens) + payload[idx + rng.randrange(2) :]
            )
        payloads.append(payload)
    return payloads


def test_decode_reports_first_matching_rejection_reason(spark):
    cases = {
        None: "empty",
        b"": "empty",
        b" ": "not_json_object",
        b"[" + make_reading_payload(1, NOW) + b"]": "not_json_object",
        make_reading_payload(1, NOW) * 2: "not_json_object",
        make_reading_payload(1, NOW) + b"]": "not_json_object",
        b'{"name": [1 2], "id": 1, "timestamp": 5}': "not_json_object",
        b'{"id": 1, "timestamp": 5,}': "not_json_object",
        b"{'id': 1, 'timestamp': 5}": "not_json_object",
        make_reading_payload(1, NOW, latitude=float("nan")): "not_json_object",
        b'{"id":1,"timestamp":5},{"_json_seal":true}': "not_json_object",
        b'{}],"_json_items":[{"id":1,"timestamp":5}': "not_json_object",
        b'{"id":1,"timestamp":5,"_json_seal":"x"}': None,
        b'{"id":1,"timestamp":5,"extra":%s.%s}' % (b"7" * 1200, b"7" * 1200): None,
        b'{"id":%s,"timestamp":5}' % (b"7" * 1200): "bad_id",
        b"{}": "bad_id",
        make_reading_payload("1", 0): "bad_id",
        make_reading_payload(7.0, NOW): "bad_id",
        make_reading_payload(2**63, NOW): "bad_id",
        b'{"id": 1e2, "timestamp": 5}': "bad_id",
        b'{"ID": 1, "inner": {"id": 1}, "timestamp": 5}': "bad_id",
        make_reading_payload(1, 0): "bad_timestamp",
        make_reading_payload(1, 2**31): "bad_timestamp",
        make_reading_payload(1, None): "bad_timestamp",
        make_reading_payload(-(2**63), 2**31 - 1): None,
        make_reading_payload(1, 1, latitude="north", name={"a": "}"}): None,
    }
    reasons = collect_sorted_rows(
        decode(make_messages_df(spark, cases)), "msg_offset", "reason"
    )
    assert reasons == list(enumerate(cases.values()))


def test_decode_matches_strict_parser_on_fuzzed_payloads(spark):
    payloads = make_fuzzed_payloads(6000)
    decoded_rows = (
        decode(make_messages_df(spark, payloads)).orderBy("msg_offset").collect()
    )
    for payload, row in zip(payloads, decoded_rows, strict=True):
        parsed = parse_strict_json_object(payload)
        assert row.is_object == (parsed is not None), payload
        fields = parsed or {}
        for field, column in (("id", "id"), ("timestamp", "ts_unix")):
            raw_value = fields.get(field)
            assert row[column] == (
                raw_value if type(raw_value) is int and abs(raw_value) < 2**63 else None
            ), payload
        for field in ("latitude", "longitude", "altitude", "velocity"):
            raw_value = fields.get(field)
            assert row[field] == (
                float(raw_value) if type(raw_value) in (int, float) else None
            ), payload
        for field in ("name", "visibility"):
            raw_value = fields.get(field)
            is_string_or_null = raw_value is None or isinstance(raw_value, str)
            assert (
                row[field] if is_string_or_null else json.loads(row[field])
            ) == raw_value, payload


def test_field_usage_counts_match_strict_parser(spark):
    payloads = [
        *make_fuzzed_payloads(2000),
        b'{"a": 1, "a": "x", "A": 1e2, "": -0, "b": "true", "c": "{"}',
    ]
    payloads.append(json.dumps({"long": 'x"\\' * 20_000}).encode())
    json_types = {str: "string", int: "integer", float: "decimal", bool: "boolean"}
    json_types |= {type(None): "null", dict: "object", list: "array"}
    expected = Counter(
        (name, json_types[type(field_value)])
        for payload in payloads
        for name, field_value in (parse_strict_json_object(payload) or {}).items()
    )
    usage = collect_sorted_rows(
        field_usage(make_messages_df(spark, payloads)),
        "field_name",
        "json_type",
        "messages",
    )
    assert usage == sorted(
        (*name_and_type, count) for name_and_type, count in expected.items()
    )


def test_normalized_polls_reports_first_matching_outcome(spark):
    cases = [
        (None, make_response_body(NOW), "no_answer"),
        (400, make_response_body(NOW), "http_error"),
        (200, None, "bad_json"),
        (200, make_response_body(NOW) + "x", "bad_json"),
        (200, make_response_body(NOW) + "}", "bad_json"),
        (200, make_response_body(NOW)[:-1], "bad_json"),
        (
            200,
            '{"position": {"latitude": 1 2, "longitude": 2}, "timestamp": 5}',
            "bad_json",
        ),
        (200, '{"position": [1, 2], "timestamp": 5}', "bad_position"),
        *(
            (200, make_response_body(None, latitude=raw_latitude), "bad_position")
            for raw_latitude in (
                "",
                "NaN",
                "Infinity",
                "1e999",
                "12,5",
                "0x1p3",
                "1d",
                "1 2",
                True,
                [1],
            )
        ),
        (200, make_response_body(5.0), "bad_timestamp"),
        (200, make_response_body(2**63), "bad_timestamp"),
        *(
            (399, make_response_body(-1, latitude=raw_latitude), "ok")
            for raw_latitude in (" +1.5 ", "15e-1", 1.5)
        ),
    ]
    polls = [
        make_poll(n, NOW, body, status) for n, (status, body, _) in enumerate(cases)
    ]
    result = collect_sorted_rows(
        normalized_polls(make_dataframe(spark, POLLS, polls)),
        "poll_id",
        "outcome",
        "latitude",
    )
    assert result == [
        (n, outcome, 1.5 if outcome == "ok" else None)
        for n, (*_, outcome) in enumerate(cases)
    ]


def test_republished_messages_match_stored_positions(spark, data_dir):
    field_to_column = {
        "timestamp": "ts_unix",
        "altitude": "altitude_km",
        "velocity": "velocity_kmh",
    }
    field_to_column |= {
        name: name for name in ("id", "latitude", "longitude", "visibility")
    }
    stored_rows = [
        row for row in read_rows(POSITIONS, data_dir) if row["id"] is not None
    ]
    published = (
        ingestion.republish_positions(spark, data_dir)
        .orderBy(col("record_id"))
        .collect()
    )
    for row, message in zip(
        sorted(stored_rows, key=lambda row: row["record_id"]), published, strict=True
    ):
        assert (message.record_id, message.msg_key) == (
            row["record_id"],
            str(row["id"]),
        )
        fields = {field: row[column] for field, column in field_to_column.items()}
        assert json.loads(message.msg_value) == {
            k: v for k, v in fields.items() if v is not None
        }


def test_decode_parses_long_numbers_and_preserves_long_digit_strings(spark):
    name = '"' + "7" * 1200
    payload = make_reading_payload(1, NOW, name=name).replace(
        b"10.0", b"10.5" + b"0" * 1200
    )
    assert collect_sorted_rows(
        decode(make_messages_df(spark, [payload])), "name", "latitude"
    ) == [(name, 10.5)]
