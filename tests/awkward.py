"""Edge-case test data for a small sensor fleet. All of it is synthetic, including the malformed payloads.

The data covers values at rule thresholds, timestamps at range boundaries, a hot key that accounts for a third of the
rows, and one heavily duplicated row.
"""

import itertools
import json
from datetime import UTC, datetime, timedelta, timezone
from random import Random

from airtally.functions.clock import DAY, EPOCH, HOUR, MINUTE, SECOND
from airtally.plans.moments import NOW
from airtally.schemas import MEASURED_METRICS, METRICS
from tests.support import INFINITY, NAN, DEFAULT_READING

MICROSECOND = timedelta(microseconds=1)
MIDNIGHT = datetime(2025, 7, 9, tzinfo=UTC)

SENSOR_LOCATIONS = {
    "hot": "north",
    "s1": "north",
    "S1": "north",
    "s1 ": "north",
    "": "north",
    "a,b c=d": 'Mill "Road", x=1',
    "\uff5e": "caf\u00e9",
    "\U0001f32b": "cafe\u0301",
    "7": "two\tlines\r\n",
}
EDGE_CASE_LOCATIONS = (None, "", "unknown", "North", "north")
BOUNDARY_VALUES = {
    "temperature": (38.0, 38.01, -5.0, -5.01),
    "humidity": (92.0, 92.01, 100.0, 104.0),
    "co2_ppm": (250.0, 700.0, 1000.0, 1000.1),
    "pm2_5": (35.0, 50.0, 50.01, 200.0),
    "pm10": (35.0, 50.0, 900.0),
    "aqi": (50.0, 50.5, 100.0, 100.5, 150.0, 150.1, 501.0),
}
SPECIAL_VALUES = (None, None, None, NAN, INFINITY, -INFINITY, 0.0, -1.0)
BOUNDARY_TIMESTAMPS = (
    NOW,
    *(
        NOW - lookback
        for lookback in (40 * SECOND, 5 * MINUTE, 15 * MINUTE, HOUR, 7 * DAY)
    ),
    MIDNIGHT,
    MIDNIGHT - DAY,
)
BAD_TIMESTAMPS = (
    None,
    EPOCH,
    EPOCH - 15 * SECOND,
    datetime(2000, 1, 1, tzinfo=UTC),
    NOW + 365 * DAY,
)
MALFORMED_PAYLOADS = (
    None,
    b"",
    b" ",
    b"{}",
    b"[1]",
    b"null",
    b"ping",
    b'{"sensor_id": "s1",',
    b'{"sensor_id": "\xff"}',
)


def tables() -> dict[str, list[dict]]:
    rng = Random(11)
    readings = _make_readings(rng)
    return {
        "sensor_readings": readings,
        "sensor_messages": _make_messages(rng, readings),
        "device_samples": _make_samples(rng),
        "sensor_catalog": _make_catalog(rng),
        "sensor_inspections": _make_inspections(rng),
        "panel_requests": _make_panel_requests(),
    }


def make_tables_with_outliers() -> dict[str, list[dict]]:
    """Return `tables()` with a few outliers so large that floating-point sums including them lose the normal values."""
    rows_by_table = tables()
    for row in rows_by_table["sensor_readings"]:
        if row["reading_id"] % 97 == 5:
            row |= dict.fromkeys(METRICS, (1e15, 3.4e38)[row["reading_id"] % 2])
    return rows_by_table


def _make_measurement(rng: Random, sensor_id: str | None) -> dict:
    def sample_value(metric: str) -> float | None:
        typical_value = round(DEFAULT_READING[metric] * rng.uniform(0.8, 1.5), 2)
        return rng.choices(
            [
                typical_value,
                rng.choice(BOUNDARY_VALUES[metric]),
                rng.choice(SPECIAL_VALUES),
            ],
            [85, 9, 6],
        )[0]

    return {
        "sensor_id": sensor_id,
        "location": (
            SENSOR_LOCATIONS.get(sensor_id)
            if rng.random() < 0.9
            else rng.choice(EDGE_CASE_LOCATIONS)
        ),
        "latitude": rng.choice((45.0, 45.0, -0.1, 0.0, 90.0, 999.0, None, NAN)),
        "longitude": rng.choice((25.0, 25.0, -0.25, 0.0, 180.0, None)),
        **{metric: sample_value(metric) for metric in METRICS},
    }


def _choose_sensor_id(rng: Random) -> str | None:
    return "hot" if rng.random() < 1 / 3 else rng.choice([*SENSOR_LOCATIONS, None])


def _make_readings(rng: Random) -> list[dict]:
    event_times = [NOW - rng.randrange(1800) * 2 * SECOND for _ in range(300)]
    event_times += [
        MIDNIGHT - rng.randrange(-270, 330) * 5 * MINUTE for _ in range(600)
    ]
    event_times += [NOW - rng.random() * 8 * DAY for _ in range(200)]
    event_times += [
        boundary + offset * MICROSECOND
        for boundary in BOUNDARY_TIMESTAMPS
        for offset in (-1, 0, 0, 1)
    ]
    rows = [
        _make_measurement(rng, _choose_sensor_id(rng)) | {"event_time": event_time}
        for event_time in (*event_times, *BAD_TIMESTAMPS)
    ]
    for row in rows:
        if (
            row["event_time"]
            and MIDNIGHT - 6 * HOUR < row["event_time"] < MIDNIGHT + 6 * HOUR
        ):
            row |= {
                "aqi": 140.0,
                "temperature": rng.choices([21.5, None, 0.0], [20, 2, 1])[0],
            }

    retries = rng.sample(rows, 60)
    corrections = [
        row | _make_measurement(rng, row["sensor_id"]) for row in rng.sample(rows, 120)
    ]
    readings = []
    for reading_id, row in enumerate([*rows, *retries, *corrections]):
        sent_at = NOW if row["event_time"] in BAD_TIMESTAMPS else row["event_time"]
        delay = rng.choice((0, 0, 1, 1, 45, 120, 700, -60, -61, 200_000)) * SECOND
        readings.append(row | {"reading_id": reading_id, "arrived_at": sent_at + delay})
    with_duplicates = [*readings, *rng.sample(readings, 50), *[readings[1]] * 200]
    return rng.sample(with_duplicates, len(with_duplicates))


def _make_payload(rng: Random, measurement: dict, event_time: datetime | None) -> bytes:
    tz = timezone(rng.choice((0, 0, 120, -210)) * MINUTE)
    body = {name: measurement[name] for name in DEFAULT_READING} | {
        "timestamp": event_time and event_time.astimezone(tz).isoformat()
    }
    edge_case_fields = (
        {"sensor_id": 7},
        {"aqi": "151"},
        {"pm10": [1]},
        {"timestamp": "no fix"},
        {"extra": {"aqi": 999}},
    )
    if rng.random() < 0.1:
        body |= rng.choice(edge_case_fields)
    return json.dumps(
        body, ensure_ascii=rng.random() < 0.5, sort_keys=rng.random() < 0.5
    ).encode()


def _make_messages(rng: Random, archived_readings: list[dict]) -> list[dict]:
    events = []
    for _ in range(500):
        arrived_at = NOW + rng.randrange(720) * 10 * SECOND
        sensor_id = _choose_sensor_id(rng)
        event_time = (
            arrived_at
            - rng.choice((0, 0, 0.25, 10, 60, 120, 150, 180, 2400, -20)) * SECOND
        )
        measurement = _make_measurement(rng, sensor_id)
        events.append((arrived_at, _make_payload(rng, measurement, event_time)))
        if rng.random() < 0.2:
            resent_measurement = rng.choice(
                (measurement, _make_measurement(rng, sensor_id))
            )
            events.append(
                (
                    arrived_at + rng.choice((0, 30, 400)) * SECOND,
                    _make_payload(rng, resent_measurement, event_time),
                )
            )
    events += [
        (NOW + HOUR, _make_payload(rng, row | {"pm10": 1.0}, row["event_time"]))
        for row in archived_readings[:20]
    ]
    events += [(NOW + 50 * MINUTE, payload) for payload in MALFORMED_PAYLOADS]

    offsets, messages = [0, 65_400, 2**40], []
    for arrived_at, payload in sorted(events, key=lambda event: event[0]):
        partition = rng.randrange(len(offsets))
        offsets[partition] += rng.choices([1, 2, 200_000], [96, 3, 1])[0]
        topic_position = {"msg_offset": offsets[partition], "msg_partition": partition}
        messages.append(
            topic_position
            | {"arrived_at": arrived_at, "msg_key": b"other", "payload": payload}
        )
    return messages


def _make_samples(rng: Random) -> list[dict]:
    rounding_ties = dict.fromkeys(MEASURED_METRICS, 2.675) | {
        "temperature": -1.005,
        "co2_ppm": 400.25,
    }
    rows = [
        *(_make_measurement(rng, _choose_sensor_id(rng)) for _ in range(150)),
        *[{"sensor_id": "s1"} | rounding_ties] * 2,
    ]
    sample_times = itertools.cycle(
        (NOW, NOW + MICROSECOND, NOW + 0.5 * SECOND, EPOCH, None)
    )
    return [
        row | {"sample_id": sample_id, "sampled_at": next(sample_times)}
        for sample_id, row in enumerate(rows)
    ]


def _make_catalog(rng: Random) -> list[dict]:
    fleet_sensors = [
        (sensor_id, location, 45 + rng.random() / 20, 25 + rng.random() / 20)
        for sensor_id, location in SENSOR_LOCATIONS.items()
    ]
    spare_sensors = [(f"spare {i}", "", 45.01, 25.01) for i in range(6)]
    coordinate_edge_cases = [
        ("east", None, -17.0, 179.99),
        ("west", None, -17.0, -179.99),
        ("lost", "x", None, NAN),
    ]
    columns = ("sensor_id", "location", "latitude", "longitude")
    return [
        dict(zip(columns, entry, strict=True))
        for entry in [*fleet_sensors[:-1], *spare_sensors, *coordinate_edge_cases]
    ]


def _make_inspections(rng: Random) -> list[dict]:
    days = [None, *((NOW - days_ago * DAY).date() for days_ago in range(12))]
    verdicts = ("ok", "ok", "stuck", "noisy", "OK", None)
    return [
        {
            "inspection_id": inspection_id,
            "sensor_id": _choose_sensor_id(rng),
            "inspected_on": day,
            "verdict": rng.choice(verdicts),
        }
        for inspection_id, day in enumerate(days * 4)
    ]


def _make_panel_requests() -> list[dict]:
    requests = [
        ("aqi", NOW - HOUR, NOW, 30),
        ("aqi", NOW - HOUR, NOW, 30),
        ("pm10", MIDNIGHT - MICROSECOND, NOW - 40 * SECOND, 7),
        ("temperature", EPOCH - DAY, NOW + 900 * DAY, 2**31 - 1),
        ("humidity", NOW, NOW - HOUR, 30),
        ("AQI", NOW - HOUR, NOW, 30),
        (None, NOW - HOUR, NOW, 30),
        ("aqi", None, NOW, 30),
        ("aqi", NOW - HOUR, NOW, 0),
        ("aqi", NOW - HOUR, NOW, None),
    ]
    columns = ("request_id", "field", "range_start", "range_stop", "every_seconds")
    return [
        dict(zip(columns, (request_id, *request), strict=True))
        for request_id, request in enumerate(requests)
    ]
