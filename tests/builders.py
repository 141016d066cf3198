"""Builders for synthetic test rows, and helpers for loading them into Spark."""

import json
import math
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from nadirflow.plans import SNAPSHOT_TIME
from nadirflow.sources import tables
from nadirflow.sources.tables import InputTable

NOW = SNAPSHOT_TIME
ALL_TABLES = [table for table in vars(tables).values() if isinstance(table, InputTable)]


def utc_datetime(seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def make_position(
    vehicle_id: int | None, second: int, latitude=10.0, longitude=20.0, **overrides
) -> dict:
    return {
        "record_id": f"{vehicle_id}_{second}",
        "id": vehicle_id,
        "ts_unix": second,
        "ts_utc": utc_datetime(second),
        "latitude": latitude,
        "longitude": longitude,
        "altitude_km": 410.0,
        "velocity_kmh": 27580.0,
        "visibility": "daylight",
        "ingested_at": utc_datetime(second + 1),
        **overrides,
    }


def ground_track_point(
    second: float, period=5560.0, inclination=51.6, node=0.0
) -> tuple[float, float]:
    """Return the (latitude, longitude) below a circular orbit, accounting for Earth's rotation."""
    angle = 2 * math.pi * (second - NOW) / period
    inclination_rad = math.radians(inclination)
    longitude = node + math.degrees(
        math.atan2(math.cos(inclination_rad) * math.sin(angle), math.cos(angle))
    )
    longitude -= 360 * (second - NOW) / 86164.0905
    return (
        math.degrees(math.asin(math.sin(inclination_rad) * math.sin(angle))),
        (longitude + 180) % 360 - 180,
    )


def make_reading_payload(vehicle_id, second, **overrides) -> bytes:
    fields = {
        "name": "probe",
        "id": vehicle_id,
        "latitude": 10.0,
        "longitude": 20.0,
        "altitude": 410.0,
        "velocity": 27580.0,
        "timestamp": second,
        "visibility": "daylight",
    }
    return json.dumps(fields | overrides).encode()


def make_message(
    offset: int, value: bytes | None, arrival_ts: float = NOW, partition=0, key=b"1"
) -> dict:
    return {
        "partition_id": partition,
        "msg_offset": offset,
        "broker_ts": utc_datetime(arrival_ts),
        "msg_key": key,
        "msg_value": value,
    }


def make_response_body(second, latitude="1.5", longitude="-2.5") -> str:
    coords = {"latitude": latitude, "longitude": longitude}
    return json.dumps({"position": coords, "timestamp": second})


def make_poll(
    poll_id: int, poll_ts: float, body: str | None, status=200, vehicle_id=1, elapsed=40
) -> dict:
    return {
        "poll_id": poll_id,
        "vehicle_id": vehicle_id,
        "vehicle_name": f"sondé-{vehicle_id}",
        "polled_at": utc_datetime(poll_ts),
        "http_status": status,
        "elapsed_ms": elapsed,
        "response_body": body,
    }


def make_site(site_id: int, latitude: float | None, longitude: float | None) -> dict:
    return {"site_id": site_id, "latitude": latitude, "longitude": longitude}


def make_band(
    band_id: int, name: str, lat_min, lat_max, lon_min=None, lon_max=None
) -> dict:
    bounds = {
        "lat_min": lat_min,
        "lat_max": lat_max,
        "lon_min": lon_min,
        "lon_max": lon_max,
    }
    return {"band_id": band_id, "region_name": name, **bounds}


def _to_arrow_table(table: InputTable, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(table.schema))


def make_dataframe(
    spark: SparkSession, table: InputTable, rows: list[dict]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows))


def append_file(data_dir: str | Path, table: InputTable, rows: list[dict]) -> None:
    """Append a Parquet file to a table, setting its mtime so streams read the files in order."""
    table_dir = Path(table.path(data_dir))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    file_path = table_dir / f"part-{file_index:03}.parquet"
    pq.write_table(_to_arrow_table(table, rows), file_path)
    os.utime(file_path, (NOW + file_index, NOW + file_index))


def write_tables(
    data_dir: Path, rows_by_table: dict[str, list[dict]], files: int = 1
) -> str:
    """Write every input table to `data_dir`. Tables missing from `rows_by_table` are empty."""
    for table in ALL_TABLES:
        for file_index in range(files):
            append_file(
                data_dir, table, rows_by_table.get(table.name, [])[file_index::files]
            )
    return str(data_dir)


def read_rows(table: InputTable, data_dir: str) -> list[dict]:
    return pq.read_table(table.path(data_dir)).to_pylist()
