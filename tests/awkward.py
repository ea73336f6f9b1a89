"""Generate a small dataset that covers the boundary conditions of every job.

All data, including the malformed payloads, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from revwatch.schemas import TABLES

HOT_CAR = 1
CARS = (HOT_CAR, HOT_CAR, HOT_CAR, HOT_CAR, HOT_CAR, 2, 3, 4, 5, 6, 7, 8, 99, None)
ONE_MICROSECOND = timedelta(microseconds=1)

# Seconds between readings: at, just below and just above each threshold that a job applies.
GAPS = (
    0,
    0.000001,
    0.999999,
    1,
    2,
    2,
    2,
    2,
    2,
    2,
    2,
    5,
    9.999999,
    10,
    10.000001,
    30,
    60,
)
LONG_GAPS = (119.999999, 120, 300, 300.000001)
LAGS = (0, 0, 0, 0, 0, 0.5, 2, 10, 600, 600.000001, -600, -600.000001, 7000)
START_TIMES = (
    datetime(1969, 12, 31, 23, 58),
    datetime(2000, 1, 1),
    datetime(2024, 2, 23, 1, 59),
    datetime(2024, 2, 26, 23, 58),
    datetime(2024, 2, 27, 23, 58),
    datetime(2024, 2, 29, 7),
    # DST starts on this day in the test session's time zone, skipping the hour from 02:00.
    datetime(2024, 3, 10, 1, 58),
)
LOAD_TIMES = (
    datetime(2024, 2, 23, 2),
    datetime(2024, 2, 23, 2, 1),
    datetime(2024, 2, 27),
    datetime(2024, 2, 28, 0, 1),
    datetime(2024, 3, 1, 23, 10),
)
EDGE_CASE_IDS = (None, "", " ", "hot", "HOT", "17")
SPEEDS = (
    None,
    -45,
    -15,
    0,
    14,
    15,
    75,
    110,
    119,
    120,
    120,
    135,
    135,
    165,
    199,
    200,
    2**31 - 1,
)
RPMS = (None, -1, 0, 3000, 5999, 6000, 6000, 6500, 7000, 7999, 8000, -(2**31))
GEARS = (None, 0, 1, 2, 3, 3, 4, 5, 7, 15)

MALFORMED_PAYLOADS = (
    None,
    "",
    " \n\t",
    "{}",
    "[]",
    "null",
    "17",
    "link down",
    '{"speed": 150, "rpm": 70',
)
WRONG_TYPE_VALUES = ("88", 88.5, 3.0, 2**32 + 88, 10**40, True, [1], {"speed": 1}, None)
INVALID_TIMESTAMPS = (
    "",
    "2024-03-01",
    "2024-03-01T23:00:00",
    "2024-02-30 23:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01 23:00:60",
    "2024-03-01 23:00:00.",
    "2024-03-01 23:00:00.1234567",
    "2024-03-01 23:00:00\n",
    "0000-03-01 23:00:00",
    1709334000,
)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every table to `data_dir` as Parquet. Tables that aren't given are written empty."""
    for name, schema in TABLES.items():
        rows = [dict(zip(schema.fieldNames(), row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _generate_events(rng: random.Random, start_times, n_bursts: int):
    """Yield tuples of event id, event time, car id, speed, rpm, gear and arrival time."""
    for _ in range(n_bursts):
        car_id = rng.choice(CARS)
        event_time = rng.choice(start_times)
        values = None
        repeat_probability = rng.choice((0.1, 0.9))
        for _ in range(rng.choice((1, 8, 40))):
            event_time += timedelta(
                seconds=rng.choice(GAPS if rng.random() < 0.92 else LONG_GAPS)
            )
            if values is None or rng.random() > repeat_probability:
                values = rng.choice(SPEEDS), rng.choice(RPMS), rng.choice(GEARS)
            unique_id = f"e{rng.getrandbits(40):x}"
            event_id = unique_id if rng.random() < 0.85 else rng.choice(EDGE_CASE_IDS)
            for _ in range(rng.choice((1, 1, 1, 1, 1, 1, 2, 3))):
                lag = rng.choice(LAGS)
                yield event_id, event_time, car_id, *values, event_time + timedelta(
                    seconds=lag
                )


def _generate_payload(rng: random.Random, fields: dict) -> str | None:
    random_value = rng.random()
    if random_value < 0.03:
        return rng.choice(MALFORMED_PAYLOADS)
    if random_value < 0.08:
        name = rng.choice(("car_id", "speed", "rpm", "gear", "expected_gear"))
        fields[name] = rng.choice(WRONG_TYPE_VALUES)
    elif random_value < 0.13:
        fields["event_time"] = rng.choice(INVALID_TIMESTAMPS)
    elif random_value < 0.15:
        fields[rng.choice(("event_id", "driver_id"))] = 17
    elif random_value < 0.17:
        fields = {"previous": {"speed": 188}, "Speed": fields.pop("speed"), **fields}
    elif random_value < 0.18:
        return json.dumps([fields])
    return json.dumps(fields, indent=rng.choice((None, None, 1)))


def _generate_messages(rng: random.Random, events, enriched: bool) -> list[tuple]:
    rows = []
    for event_id, event_time, car_id, speed, rpm, gear, received_at in events:
        fields = {"event_id": event_id, "event_time": str(event_time), "car_id": car_id}
        fields |= {"speed": speed, "rpm": rpm, "gear": gear}
        if enriched:
            fields |= {
                "driver_id": rng.choice(("2", "11", "12", "", None)),
                "brand_name": rng.choice(("Alder", "alder", None)),
                "model_name": rng.choice(("08", "8", None)),
                "color_name": rng.choice(
                    ("Black", "White", "Silver", "black", "White ", None)
                ),
                "expected_gear": rng.choice((4, 4, 5, None)),
            }
        rows.append((received_at, _generate_payload(rng, fields)))
    return _assign_row_ids(rng, rows)


def _assign_row_ids(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    row_ids = rng.sample(range(-len(rows), len(rows)), len(rows))
    return [(row_id, *row) for row_id, row in zip(row_ids, rows)]


def _generate_car_registry(rng: random.Random) -> list[tuple]:
    rows = []
    for car_id in range(1, 13):
        base_row = car_id, 10 + car_id // 2, car_id % 4 + 1, car_id % 5 + 1
        for _ in range(rng.choice((0, 1, 1, 1, 2, 3))):
            dirty_row = (
                car_id,
                rng.choice((None, 2, 11, 30 + car_id)),
                *rng.choices((None, 1, 2, 77), k=2),
            )
            rows.append(base_row if rng.random() < 0.7 else dirty_row)
    return [*rows, (13, None, None, None), (14, 14, 14, 1)]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    live_start_times = [
        datetime(2024, 3, 1, 23) + timedelta(minutes=n) for n in (-1, 9, 40, 114)
    ]
    live_events = list(_generate_events(rng, live_start_times, 40))
    readings = [*_generate_events(rng, START_TIMES, 70), *live_events[:60]]
    readings += [
        (*event[:-1], event[-1] - ONE_MICROSECOND) for event in live_events[60:120]
    ]
    readings += [(event[0], None, *event[2:]) for event in readings[:30]]
    readings += [(*[None] * 6, START_TIMES[-1])] * 2
    # A car with a unique model and a reset device clock, idling at increasing rpm.
    readings += [
        (
            None,
            START_TIMES[1] + timedelta(seconds=2 * n),
            14,
            0,
            700 + n,
            1,
            START_TIMES[-1],
        )
        for n in range(201)
    ]
    # Interleaved readings from two devices that share a car id.
    timestamps = [START_TIMES[5] + timedelta(seconds=n) for n in range(150)]
    readings += [
        (None, ts, 15, 40 + n % 2 * 50, 3000, 2, ts) for n, ts in enumerate(timestamps)
    ]
    delays = (-0.000001, 0, 1, 1, 120, 120.000001)
    alert_events = [
        (*e[:-1], e[-1] + timedelta(seconds=rng.choice(delays)))
        for e in live_events[100:]
    ]
    return write_tables(
        data_dir,
        car_models=[
            (1, "Alder", "08"),
            (2, "alder", 'X "\\" 雲\n'),
            (3, None, ""),
            (4, "", None),
        ],
        car_colors=[(1, "Black"), (2, "White"), (3, "Silver"), (4, "Black"), (5, None)],
        cars=_generate_car_registry(rng),
        car_snapshots=[
            (*car, load_time)
            for load_time in LOAD_TIMES
            for car in _generate_car_registry(rng)
        ],
        readings=_assign_row_ids(rng, readings),
        sensor_messages=_generate_messages(rng, live_events, enriched=False),
        enriched_messages=_generate_messages(rng, live_events, enriched=True),
        alert_messages=_generate_messages(rng, alert_events, enriched=True),
        logger_readings=_assign_row_ids(
            rng, [event[1:] for event in _generate_events(rng, START_TIMES, 20)]
        ),
    )
