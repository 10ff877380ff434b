"""Tests for the decoders. All payloads are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.errors import SparkRuntimeException

from footfall.operators import decode
from tests.building import (
    ABSENT,
    NOON,
    make_access_json,
    at,
    records,
    collect_sorted_rows,
    table,
)

VALID_PAYLOAD = make_access_json()
DROPPED, FATAL = "dropped", "fatal"

# Each payload with its expected status or outcome under the permissive, strict and fail-fast rules.
DECODE_CASES = [
    (VALID_PAYLOAD, 200, 200, 200),
    (f" {VALID_PAYLOAD}\n", 200, 200, 200),
    (VALID_PAYLOAD.replace("status", r"st\u0061tus"), 200, 200, 200),
    (VALID_PAYLOAD[:-1] + ', "status": 404}', 404, 404, 404),
    (make_access_json(endpoint='é"' * 50_000), 200, 200, 200),
    (make_access_json(status="200"), DROPPED, 200, 200),
    (make_access_json(status=-200.9), DROPPED, -200, -200),
    (make_access_json(status=2**31 - 1), 2**31 - 1, 2**31 - 1, 2**31 - 1),
    (make_access_json(status=2**31), DROPPED, "bad_value", FATAL),
    (make_access_json(status="OK"), DROPPED, "bad_value", FATAL),
    (make_access_json(status=ABSENT), DROPPED, 0, None),
    (make_access_json(endpoint=None), DROPPED, "no_endpoint", 200),
    (make_access_json(endpoint=ABSENT, Endpoint="/home"), DROPPED, "unknown_key", 200),
    (make_access_json(trace=None), 200, "unknown_key", 200),
    (make_access_json(metodo=["GET"]), 200, "bad_value", 200),
    (make_access_json(timestamp="2024-01-01T12:00:00"), 200, "bad_time", 200),
    (make_access_json(timestamp="2024-02-30T12:00:00Z"), 200, "bad_time", FATAL),
    (VALID_PAYLOAD[:-1], DROPPED, "not_object", FATAL),
    (VALID_PAYLOAD + VALID_PAYLOAD, DROPPED, "not_object", FATAL),
    (VALID_PAYLOAD + ',{"end":0}]', DROPPED, "not_object", FATAL),
    (f"[{VALID_PAYLOAD}]", DROPPED, "not_object", FATAL),
    (VALID_PAYLOAD.replace('"', "'"), DROPPED, "not_object", FATAL),
    (VALID_PAYLOAD.encode().replace(b"home", b"\xff"), DROPPED, "not_object", FATAL),
    ("", DROPPED, "not_object", FATAL),
    (None, DROPPED, "not_object", DROPPED),
]


@pytest.mark.parametrize(
    ("column", "decoder", "outcome"),
    [
        (1, decode.decode_permissive, "string(status_code)"),
        (2, decode.decode_strict, "coalesce(reason, string(status_code))"),
        (3, decode.screen_fail_fast, f"if(fatal, '{FATAL}', string(status_code))"),
    ],
)
def test_decoder_returns_expected_outcome_for_each_payload(
    spark, column, decoder, outcome
):
    decoded_df = decoder(records(spark, *(case[0] for case in DECODE_CASES)))
    actual = dict(collect_sorted_rows(decoded_df, "topic_offset", outcome))
    assert {
        case[0]: str(actual.get(offset, DROPPED))
        for offset, case in enumerate(DECODE_CASES)
    } == {case[0]: str(case[column]) for case in DECODE_CASES}


def test_parses_only_complete_and_valid_iso_timestamps(spark):
    expected_times = {
        "2024-01-01T12:00:00.123456789Z": at(microseconds=123456),
        "2024-01-01T12:00:00": NOON,
        "2024-01-01T09:00:00.5-03:00": at(seconds=0.5),
        "2024-01-01 12:00:00": None,
        "2024-01-01T24:00:00Z": None,
        "2023-02-29T12:00:00Z": None,
        " 2024-01-01T12:00:00Z": None,
        "2024-01-01": None,
        "now": None,
    }
    decoded_df = decode.decode_permissive(
        records(spark, *(make_access_json(timestamp=t) for t in expected_times))
    )
    assert collect_sorted_rows(decoded_df, "topic_offset", "event_time") == list(
        enumerate(expected_times.values())
    )


def test_strict_decoder_truncates_timestamps_to_milliseconds(spark):
    topic_df = records(spark, make_access_json(timestamp="2024-01-01T12:00:00.001999Z"))
    assert collect_sorted_rows(decode.decode_strict(topic_df), "event_time") == [
        (at(milliseconds=1),)
    ]


def test_non_string_values_are_decoded_as_json_text(spark):
    topic_df = records(
        spark, make_access_json(metodo=True, endpoint={"s": ["s", 1]}, ip_origem=7)
    )
    actual = collect_sorted_rows(
        decode.decode_permissive(topic_df), "http_method", "endpoint", "client_ip"
    )
    assert actual == [("true", '{"s":["s",1]}', "7")]


def _make_mutated_payload(rng: random.Random) -> bytes:
    payload = bytearray(
        make_access_json(endpoint=rng.choice(["/home", '/a"\\', "/é"])).encode()
    )
    for _ in range(rng.choice([1, 1, 2])):
        pos = rng.randrange(len(payload))
        replacement = rng.choice(["", *'é"\\{}[],: 0-.es\n']).encode(
            rng.choice(["utf8", "latin1"])
        )
        payload[pos : pos + rng.randrange(2)] = replacement
    return bytes(payload)


def test_fuzzed_payload_decoding_matches_stdlib_json(spark):
    rng = random.Random(7)
    payloads = [_make_mutated_payload(rng) for _ in range(4000)]
    inspected_df = decode.inspect_access_records(records(spark, *payloads))
    actual = collect_sorted_rows(
        inspected_df, "topic_offset", "is_object", "endpoint", "status_code"
    )
    for payload, (_, *fields) in zip(payloads, actual, strict=True):
        try:
            parsed = json.loads(payload.decode())
        except ValueError:
            assert fields == [False, None, None], payload
        else:
            status = parsed.get("status")
            expected_status = status if isinstance(status, int) else None
            assert fields == [True, parsed.get("endpoint"), expected_status], payload


def test_fail_fast_accepts_valid_input(spark):
    topic_df = records(spark, VALID_PAYLOAD, None, make_access_json(endpoint=ABSENT))
    assert collect_sorted_rows(decode.decode_fail_fast(topic_df), "endpoint") == [
        (None,),
        ("/home",),
    ]


def test_fail_fast_reports_malformed_record_even_if_no_column_is_read(spark):
    with pytest.raises(SparkRuntimeException, match="partition 0 at offset 1"):
        decode.decode_fail_fast(records(spark, VALID_PAYLOAD, "{")).count()


def test_counters_require_unquoted_integers(spark):
    topic_df = records(
        spark,
        '{"endpoint": "login", "timestamp": 5, "count": -2}',
        '{"count": 0, "more": [], "timestamp": 9223372036854775807, "endpoint": "search"}',
        '{"endpoint": "login", "timestamp": 9223372036854775808, "count": 1}',
        '{"endpoint": "login", "timestamp": 5, "count": "1"}',
        '{"endpoint": "login", "timestamp": 5.0, "count": 1}',
        VALID_PAYLOAD,
    )
    actual = collect_sorted_rows(
        decode.decode_counters(topic_df), "endpoint", "event_ms", "hit_count"
    )
    assert actual == [("login", 5, -2), ("search", 2**63 - 1, 0)]


def test_result_payloads_are_escaped_and_round_trip(spark):
    schema = "window_start timestamp, window_end timestamp, endpoint string, cnt bigint"
    window_row = (at(-9), at(1), '/é"\\\n\x1f', 2)
    [(payload,)] = collect_sorted_rows(
        table(spark, schema, [window_row]).select(decode.result_payload())
    )
    assert payload == (
        '{"window_start":"2024-01-01T11:51:00Z","window_end":"2024-01-01T12:01:00Z",'
        r'"endpoint":"/é\"\\\n\u001F","count":2}'
    )
    decoded_df = decode.decode_results(records(spark, payload))
    assert collect_sorted_rows(
        decoded_df, "window_start", "window_end", "endpoint", "cnt"
    ) == [window_row]
