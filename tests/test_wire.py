"""Test message decoding and publishing. The malformed payloads are synthetic."""

import json
import math
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from airtally.functions.shapes import union_all
from airtally.operators.messages import (
    ARRIVAL_ORDER,
    select_accepted_readings,
    decode,
    encode,
    select_rejected_messages,
)
from airtally.plans.ingest import publish_readings, quarantine_messages
from airtally.schemas import METRICS
from airtally.sources.dataset import read_messages
from airtally.sources.quarantine import ACCEPTED_TABLE
from airtally.sources.tables import KeyedTable
from tests.support import (
    INFINITY,
    DEFAULT_READING,
    make_archive_df,
    at,
    make_message,
    make_messages_df,
    query,
    make_raw_message,
    reading,
    values,
)

WHEN = b'"timestamp": "2024-01-01T00:00:01Z"'
VALID_PAYLOAD = b'{"sensor_id": "s1", ' + WHEN + b"}"

REJECTION_CASES = {
    None: "empty",
    b"": "empty",
    b"  ": "not_object",
    b"hello": "not_object",
    b"null": "not_object",
    b"7": "not_object",
    b"}": "not_object",
    VALID_PAYLOAD[:-1]: "not_object",
    VALID_PAYLOAD + b" trailing": "not_object",
    VALID_PAYLOAD + VALID_PAYLOAD: "not_object",
    VALID_PAYLOAD + b"," + VALID_PAYLOAD: "not_object",
    VALID_PAYLOAD + b'],"x":[1': "not_object",
    VALID_PAYLOAD + b'],"closed":true} junk': "not_object",
    VALID_PAYLOAD + b',"seal"] junk': "not_object",
    VALID_PAYLOAD + b"]": "not_object",
    json.dumps(VALID_PAYLOAD.decode()).encode(): "not_object",
    b"[" + VALID_PAYLOAD: "not_object",
    b"[" + VALID_PAYLOAD + b"]": "not_object",
    VALID_PAYLOAD[:-1] + b",}": "not_object",
    VALID_PAYLOAD.replace(b'"', b"'"): "not_object",
    VALID_PAYLOAD.replace(b"s1", b"\xff"): "not_object",
    b"{}": "no_sensor_id",
    VALID_PAYLOAD.replace(b"sensor_id", b"Sensor_ID"): "no_sensor_id",
    VALID_PAYLOAD.replace(b'"s1"', b"null"): "no_sensor_id",
    b'{"inner": ' + VALID_PAYLOAD + b"}": "no_sensor_id",
    b'{"sensor_id": "s1"}': "bad_time",
    VALID_PAYLOAD: None,
    b"\n " + VALID_PAYLOAD + b"\r\n": None,
    VALID_PAYLOAD.replace(b"s1", b""): None,
    VALID_PAYLOAD.replace(b"s1", b"}"): None,
    VALID_PAYLOAD[:-1] + b', "aqi": "high", "damage": "none"}': None,
    VALID_PAYLOAD[:-1] + rb', "\u0061qi": "x"}': None,
    VALID_PAYLOAD[:-1] + b', "aqi": {"twice": 1, "twice": 2}}': None,
}

TIMESTAMP_CASES = {
    "2024-01-01T00:00:01+00:00": at(1),
    "2024-01-01T02:00:01+02:00": at(1),
    "2023-12-31T20:30:01-0330": at(1),
    "2024-01-01T00:00:01.123456Z": at(1.123456),
    "2024-01-01T00:00:01": at(1),
    "2024-01-01 00:01": at(60),
    "2024-01-01": at(0),
    "20240101": at(0),
    "20240101T000001Z": at(1),
    "20240101T0201+0200": at(60),
    "2024-01-01T01+01": at(0),
    "2024-01-01T00:00:01,5Z": at(1.5),
    "2024-01-01T0": None,
    "1704067200": None,
    "2024-02-30T00:00:00Z": None,
    "2024-01-01T25:00:00Z": None,
    "2024": None,
    "12:00:00": None,
    "now": None,
    "": None,
}


def decode_fields(spark, *json_fields: bytes) -> list[dict]:
    rows = [
        make_raw_message(offset, VALID_PAYLOAD[:-1] + b", " + field + b"}")
        for offset, field in enumerate(json_fields)
    ]
    return (
        select_accepted_readings(decode(make_messages_df(spark, rows)))
        .orderBy("msg_offset")
        .toArrow()
        .to_pylist()
    )


def test_decode_assigns_first_matching_rejection_reason(spark):
    decoded_df = decode(
        make_messages_df(
            spark,
            [
                make_raw_message(offset, payload)
                for offset, payload in enumerate(REJECTION_CASES)
            ],
        )
    )
    reasons = [reason for _, reason in values(decoded_df, "msg_offset", "reason")]
    assert dict(zip(REJECTION_CASES, reasons, strict=True)) == REJECTION_CASES
    rejected_payloads = [
        payload
        for _, payload in values(
            select_rejected_messages(decoded_df), "msg_offset", "payload"
        )
    ]
    assert rejected_payloads == [
        payload for payload, reason in REJECTION_CASES.items() if reason
    ]


def test_timestamps_are_parsed_to_utc(spark):
    rows = [
        make_message(offset, 0, timestamp=text)
        for offset, text in enumerate(TIMESTAMP_CASES)
    ]
    assert (
        dict(values(decode(make_messages_df(spark, rows)), "timestamp", "event_time"))
        == TIMESTAMP_CASES
    )


def test_non_numeric_metric_becomes_null_without_affecting_other_fields(spark):
    invalid_values = (
        b'"hot"',
        b'"1.5"',
        b'"NaN"',
        b'""',
        b"true",
        b"[1]",
        b'{"pm10": 1}',
    )
    rows = decode_fields(
        spark,
        *(
            b'"humidity": 1, "aqi": ' + value + b', "pm10": 2'
            for value in invalid_values
        ),
    )
    assert [(row["humidity"], row["aqi"], row["pm10"]) for row in rows] == [
        (1.0, None, 2.0)
    ] * len(invalid_values)


def test_decode_handles_json_edge_cases(spark):
    nan_row, duplicate_key_row, numeric_id_row, escaped_row = decode_fields(
        spark,
        b'"aqi": NaN',
        b'"aqi": 1, "aqi": 2',
        b'"sensor_id": 7',
        rb'"location": "\u00e9 \"aqi\": \"x\""',
    )
    assert math.isnan(nan_row["aqi"])
    assert (
        duplicate_key_row["aqi"],
        numeric_id_row["sensor_id"],
        escaped_row["location"],
    ) == (2.0, "7", 'é "aqi": "x"')


def test_encode_decode_round_trip(spark):
    input_df = make_archive_df(
        spark,
        [
            reading(0, 0),
            reading(
                1, 1.000001, sensor_id="é\n\\", location='"aqi":"NaN"', aqi=INFINITY
            ),
            reading(2, 2, sensor_id="", location=None, temperature=None),
        ],
    )
    decoded_df = decode(encode(input_df))
    assert values(decoded_df, "event_time", *DEFAULT_READING) == values(
        input_df, "event_time", *DEFAULT_READING
    )
    assert all(
        key == sensor_id.encode()
        for key, sensor_id in values(decoded_df, "msg_key", "sensor_id")
    )


def test_each_message_is_accepted_or_quarantined_exactly_once_across_reruns(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        quarantined_df = quarantine_messages(spark, awkward_dir, str(tmp_path))
    combined_df = union_all(
        quarantined_df, KeyedTable(spark, f"{tmp_path}/accepted", ACCEPTED_TABLE).read()
    )
    assert values(combined_df, *ARRIVAL_ORDER) == values(
        read_messages(spark, awkward_dir), *ARRIVAL_ORDER
    )


def clamp_and_round(
    value: float | None, precision: str, low: float = -INFINITY, high: float = INFINITY
) -> float | None:
    if value is None or not math.isfinite(value):
        return None
    return float(
        Decimal(repr(min(max(value, low), high))).quantize(
            Decimal(precision), ROUND_HALF_UP
        )
    )


def expected_payload(sample: dict, catalog_entry: dict) -> dict:
    pm2_5 = clamp_and_round(sample["pm2_5"], "0.01", low=0)
    return {
        "sensor_id": sample["sensor_id"],
        **{
            name: catalog_entry.get(name)
            for name in ("location", "latitude", "longitude")
        },
        "timestamp": sample["sampled_at"]
        .astimezone(UTC)
        .isoformat(timespec="microseconds"),
        "temperature": clamp_and_round(sample["temperature"], "0.01"),
        "humidity": clamp_and_round(sample["humidity"], "0.01", low=0, high=100),
        "co2_ppm": clamp_and_round(sample["co2_ppm"], "0.1", low=300),
        "pm2_5": pm2_5,
        "pm10": clamp_and_round(sample["pm10"], "0.01", low=0),
        "aqi": (
            None
            if pm2_5 is None
            else clamp_and_round(pm2_5 / 35.4 * 150, "0.1", high=500)
        ),
    }


@pytest.mark.parametrize("folder", ["awkward_dir", "fleet_dir"])
def test_published_messages_match_python_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    catalog = {
        entry["sensor_id"]: entry
        for entry in query(data_dir, "FROM sensor_catalog").to_pylist()
    }
    samples = query(
        data_dir,
        "FROM device_samples WHERE sensor_id IS NOT NULL AND sampled_at IS NOT NULL",
    )
    expected = [
        expected_payload(sample, catalog.get(sample["sensor_id"], {}))
        for sample in samples.to_pylist()
    ]

    published_rows = publish_readings(spark, data_dir).toArrow().to_pylist()
    payloads = [json.loads(row["payload"]) for row in published_rows]
    assert sorted(payloads, key=repr) == sorted(expected, key=repr)
    for row, payload in zip(published_rows, payloads, strict=True):
        assert row["msg_key"] == payload["sensor_id"]
        assert row["event_time"] == datetime.fromisoformat(payload["timestamp"])
        assert [row[metric] for metric in METRICS] == [
            payload[metric] for metric in METRICS
        ]
