"""Synthetic tables covering boundary cases for time windows, chunks, regions and coordinates.

All content, including the deliberately corrupted messages and responses, is synthetic test data.
"""

import itertools
import random

from nadirflow.sources.tables import (
    ATTEMPTS,
    BANDS,
    MESSAGES,
    POLLS,
    POSITIONS,
    REVIEWS,
    SITES,
)
from tests.builders import (
    NOW,
    make_response_body,
    make_band,
    utc_datetime,
    make_message,
    ground_track_point,
    make_poll,
    make_position,
    make_reading_payload,
    make_site,
)

AGES = (
    -400,
    -3,
    0,
    1,
    14,
    15,
    59,
    60,
    3599,
    3600,
    86100,
    86399,
    86400,
    86401,
    86414,
    86459,
)
STEPS = (0, 0, 1, 1, 1, 2, 7, 14, 15, 16, 59, 60, 299, 300, 3600, 90000)
LATITUDES = (
    None,
    -999.0,
    -90.0,
    -60.0,
    -30.0,
    -1.005,
    0.0,
    0.05,
    1.005,
    30.0,
    60.0,
    88.7,
    90.0,
)
LONGITUDES = (
    None,
    -180.0,
    -179.9,
    -100.0,
    -0.00625,
    0.0,
    0.01875,
    25.0,
    179.9,
    180.0,
    200.0,
)
ALTITUDES = (None, 253.5, 400.0, 408.0, 408.0, 408.25, 420.0)
VELOCITIES = (None, 999.5, 27000.0, 27600.0, 27600.0, 28500.0)
VISIBILITIES = (
    None,
    "",
    "Daylight",
    "eclipsed ",
    "éclipsé",
    *["daylight", "eclipsed"] * 3,
)
MALFORMED_VALUES = (
    None,
    b"",
    b" ",
    b"null",
    b"{}",
    b"[1]",
    b"\xff\xfe{}",
    b'{"id": 1, "timestamp": 5',
    b'{"id": 1, "timestamp": 5} and more',
    b'{"id": 1, "timestamp": 5, "name": "\xff"}',
    b'{"ID": 1, "timestamp": 5, " odd name": [1, {"id": 2}], "nested": {"a": null}}',
    make_reading_payload(None, NOW),
    make_reading_payload("1", NOW),
    make_reading_payload(2**63, NOW),
    make_reading_payload(7.0, NOW),
    *(
        make_reading_payload(1, ts)
        for ts in (0, -1, 2**31, NOW * 1000, NOW + 0.5, str(NOW), None)
    ),
)
MALFORMED_BODIES = (
    None,
    "",
    "<html>Try again</html>",
    "[]",
    make_response_body(NOW)[:-1],
    make_response_body(NOW, latitude="NaN"),
    make_response_body(NOW, latitude="12,5"),
    make_response_body(NOW, longitude=None),
    make_response_body(NOW, longitude=True),
    make_response_body(NOW + 0.5),
    make_response_body(str(NOW)),
    '{"position": 5, "timestamp": 5}',
)


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Return shuffled rows keyed by table name."""
    rng = random.Random(seed)
    positions = _edge_case_positions(rng) + _orbiting_positions(rng)
    polls = _polls(rng)
    messages = _messages(rng, positions, polls)
    rows_by_table = {
        POSITIONS.name: positions,
        MESSAGES.name: _with_duplicates_and_skew(rng, messages),
        POLLS.name: _with_duplicates_and_skew(rng, polls),
        ATTEMPTS.name: _with_duplicates_and_skew(rng, _attempts(rng, messages)),
        REVIEWS.name: _reviews(rng, positions),
        BANDS.name: _bands(),
        SITES.name: _sites(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in rows_by_table.items()}


def _with_duplicates_and_skew(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate a sample of rows, and repeat one row to make up about a third of the result."""
    return (
        rows
        + rng.sample(rows, len(rows) // 10)
        + [rows[len(rows) // 2]] * (len(rows) // 2)
    )


def _edge_case_positions(rng: random.Random) -> list[dict]:
    timestamps_by_vehicle = {
        vehicle_id: list(
            itertools.accumulate(rng.choices(STEPS[:steps_end], k=120), initial=start)
        )
        for vehicle_id, start, steps_end in (
            (1, NOW - 4000, -2),
            (2, NOW - 500_000, None),
            (3, NOW - 88_000, -1),
            (-4, -1000, -2),
        )
    }
    timestamps_by_vehicle |= {
        5: [NOW - age for age in AGES],
        None: [NOW - age for age in AGES * 2],
    }
    timestamps_by_vehicle |= {2**40 + age: [NOW - age] for age in AGES}
    rows, coords = [], (0.0, 0.0)
    for vehicle_id, timestamps in timestamps_by_vehicle.items():
        for index, ts in enumerate(timestamps):
            if rng.random() < 0.6:
                coords = rng.choice(LATITUDES), rng.choice(LONGITUDES)
            delay = rng.choice((None, -2, 0, 0.5, 14.9, 15, 300, 90000))
            row = make_position(
                vehicle_id,
                ts,
                *coords,
                ts_utc=rng.choice(
                    (utc_datetime(ts), utc_datetime(ts), utc_datetime(ts + 0.5), None)
                ),
                altitude_km=rng.choice(ALTITUDES),
                velocity_kmh=rng.choice(VELOCITIES),
                visibility=rng.choice(VISIBILITIES),
                ingested_at=None if delay is None else utc_datetime(ts + delay),
            )
            if ts in timestamps[:index]:
                row["record_id"] = f"{rng.choice('Zaé')}_{vehicle_id}_{index}_r"
            rows.append(row)
    return [*rows, make_position(6, NOW - 500_000, record_id=f"6_{NOW}")]


def _orbiting_positions(rng: random.Random) -> list[dict]:
    rows = []
    for vehicle_id, period, inclination, step, count in (
        (10, 5560.0, 51.6, 45, 600),
        (11, 6020.0, 89.5, 110, 150),
        (12, 5700.0, 97.0, 200, 90),
    ):
        coords = None
        for ts in range(NOW - step * count, NOW, step):
            fault_draw = rng.random()
            if fault_draw > 0.05 or coords is None:
                coords = ground_track_point(
                    ts, period, inclination, node=40.0 * vehicle_id
                )
            reported_coords = (
                (rng.uniform(-90, 90), rng.uniform(-180, 180))
                if fault_draw > 0.98
                else coords
            )
            altitude = rng.gauss(400 + vehicle_id, 0.3) + (60 * rng.random()) * (
                fault_draw < 0.03
            )
            rows.append(
                make_position(
                    vehicle_id, ts, *reported_coords, altitude_km=round(altitude, 2)
                )
            )
    return rows


def _polls(rng: random.Random) -> list[dict]:
    rows = []
    for poll_id in range(300):
        poll_ts = NOW - rng.choice((30, 200, 2400, 9600)) + rng.randrange(-120, 120) / 4
        ts = rng.choice((int(poll_ts), int(poll_ts) - 1, NOW - 30, 0, 2**40))
        valid_bodies = (
            make_response_body(ts),
            make_response_body(ts, " +6.5", "7 "),
            make_response_body(ts, -1e-3, 190),
        )
        body = rng.choice(MALFORMED_BODIES if rng.random() < 0.3 else valid_bodies)
        status = rng.choice((200, 200, 200, 200, 399, 400, 429, 503, None))
        vehicle_id = rng.choice((1, 1, 2, 99))
        elapsed_ms = rng.choice((None, 5, 3000))
        rows.append(make_poll(poll_id, poll_ts, body, status, vehicle_id, elapsed_ms))
    return rows


def _messages(
    rng: random.Random, positions: list[dict], polls: list[dict]
) -> list[dict]:
    events = [(NOW - rng.randrange(100_000), value) for value in MALFORMED_VALUES * 2]
    events += [
        (NOW, make_reading_payload(6, NOW)),
        (NOW, make_reading_payload(2**63 - 1, 1)),
        (NOW, make_reading_payload(7, 2**31 - 1)),
    ]
    for row in rng.choices(positions[:700], k=450):
        fields = {name: row[name] for name in ("latitude", "longitude", "visibility")}
        fields |= {"altitude": row["altitude_km"], "velocity": row["velocity_kmh"]}
        overrides = rng.choice(
            ({}, {}, {}, {"altitude": 408}, {"latitude": "1"}, {"visibility": [1]})
        )
        ts = row["ts_unix"] + rng.choice((0, 0, 1))
        arrival_ts = max(ts, 0) + rng.choice((0, 0, 0.000001, 20, 300, 100_000))
        events.append(
            (arrival_ts, make_reading_payload(row["id"], ts, **fields | overrides))
        )
    for row in rng.choices(polls, k=200):
        poll_ts = row["polled_at"].timestamp()
        arrival_ts = poll_ts + rng.choice((-0.25, 0, 30, 60, 60.25))
        events.append(
            (arrival_ts, make_reading_payload(row["vehicle_id"], int(poll_ts)))
        )

    rows = []
    offsets = {0: (1 << 17) - 150, 1: 5_000_000_000, 2: 0}
    for arrival_ts, value in sorted(
        events, key=lambda event: event[0] + rng.uniform(0, 600)
    ):
        partition = rng.choice((0, 0, 1, 2))
        offsets[partition] += rng.choice((1,) * 30 + (2, 40))
        key = rng.choice(
            (b"1", b"1", b"2", b"", b"\xff", None, str(len(rows)).encode())
        )
        rows.append(make_message(offsets[partition], value, arrival_ts, partition, key))
    return [
        *rows,
        make_message(10**12, None, NOW + 5, 2),
        make_message(3, make_reading_payload(8, NOW), NOW + 5, 3),
    ]


def _attempts(rng: random.Random, messages: list[dict]) -> list[dict]:
    rows = []
    for attempt_id, first_message in enumerate(rng.sample(messages, 120)):
        outcome = rng.choice(("ok", "ok", "failed", "OK", None))
        start_ts = first_message["broker_ts"].timestamp() + rng.choice(
            (0, 2, 400, 4000)
        )
        rows.append(
            {
                "attempt_id": attempt_id,
                "run_id": f"run {attempt_id % 5}",
                "partition_id": 9 if attempt_id == 0 else first_message["partition_id"],
                "batch_no": rng.randrange(25),
                "start_offset": first_message["msg_offset"],
                "end_offset": first_message["msg_offset"]
                + rng.choice((-1, 0, 1, 3, 16, 17)),
                "started_at": utc_datetime(start_ts),
                "duration_ms": rng.choice((None, 0, 2000, 2001)),
                "outcome": outcome,
                "rows_written": rng.choice((None, 0, 12)),
            }
        )
    huge_range_overrides = {
        "attempt_id": 500,
        "partition_id": 1,
        "outcome": "failed",
        "end_offset": 2**62,
    }
    return [*rows, rows[1] | huge_range_overrides | {"start_offset": 5_000_000_100}]


def _reviews(rng: random.Random, positions: list[dict]) -> list[dict]:
    record_ids = [row["record_id"] for row in rng.sample(positions, 100)] + [
        "not stored"
    ]
    return [
        {
            "review_id": review_id,
            "record_id": rng.choice(record_ids),
            "reviewed_at": utc_datetime(NOW - rng.randrange(3)),
            "is_anomaly": rng.choice((True, False, None)),
        }
        for review_id in range(250)
    ]


def _bands() -> list[dict]:
    """Return bands with overlaps, gaps, a duplicate name and one-sided longitude bounds."""
    return [
        make_band(1, "Søuth", -90.0, -60.0),
        make_band(2, "West", -30.0, 30.0, -180.0, 0.0),
        make_band(3, "Middle", -10.0, 45.0, -100.0, 25.0),
        make_band(4, "West", 30.0, 60.0, None, -150.0),
        make_band(5, "East", 0.0, 60.0, 100.0, None),
        make_band(6, "Ocean", 70.0, 90.0, 0.0, 180.0),
        make_band(7, "Nowhere", 20.0, 10.0),
    ]


def _sites(rng: random.Random) -> list[dict]:
    locations = [
        (90.0, 0.0),
        (-88.0, 10.0),
        (0.0, 180.0),
        (0.5, -179.0),
        (0.0, 0.0),
        (0.0, 0.0),
    ]
    locations += [(None, 3.0), (4.0, None), (123.0, 0.0), (0.0, 181.0), (-72.0, 100.0)]
    locations += [(rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in range(30)]
    return [make_site(site_id, *coords) for site_id, coords in enumerate(locations)]
