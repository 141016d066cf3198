"""Look up the map region for each position."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from nadirflow.operators.joins import join_dimension

# Fallbacks for unmatched positions: ocean if within any band's latitude range, otherwise unknown.
OCEAN_REGION = "Ocean"
UNKNOWN_REGION = "Unknown"

MAX_INLINE_BANDS = 64


def with_region(
    positions: DataFrame, bands: DataFrame, inline_bands: int = MAX_INLINE_BANDS
) -> DataFrame:
    """Add `band_id` and `region` from the lowest-id band that contains the position.

    Ranges are half-open, and a null longitude bound is unbounded. The row count is preserved, and
    streaming input is supported. Up to `inline_bands` bands are inlined as one CASE expression to
    avoid a join; larger maps are joined by latitude bucket.
    """
    collected_bands = bands.orderBy("band_id").limit(inline_bands + 1).collect()
    if len(collected_bands) > inline_bands:
        return _join_bands(positions, bands)
    return _inline_bands(positions, collected_bands)


def _inline_bands(positions: DataFrame, bands: list[Row]) -> DataFrame:
    def build_range_condition(
        column: str, low: float | None, high: float | None
    ) -> str:
        bounds = [
            (op, bound) for op, bound in ((">=", low), ("<", high)) if bound is not None
        ]
        return (
            " AND ".join(f"{column} {op} double('{bound}')" for op, bound in bounds)
            or "true"
        )

    results = [(band.band_id, band.region_name) for band in bands]
    results += [(None, OCEAN_REGION), (None, UNKNOWN_REGION)]
    lat_conditions = [
        build_range_condition("latitude", band.lat_min, band.lat_max) for band in bands
    ]
    conditions = [
        f"{lat_condition} AND {build_range_condition('longitude', band.lon_min, band.lon_max)}"
        for lat_condition, band in zip(lat_conditions, bands)
    ]
    conditions += [" OR ".join(dict.fromkeys(lat_conditions)) or "false", "true"]
    when_clauses = " ".join(
        f"WHEN {condition} THEN {index}" for index, condition in enumerate(conditions)
    )

    band_ids, region_names = (
        lit(list(values))[col("_answer")] for values in zip(*results)
    )
    return (
        positions.withColumn("_answer", expr(f"CASE {when_clauses} END"))
        .withColumns({"band_id": band_ids.cast("long"), "region": region_names})
        .drop("_answer")
    )


def _latitude_bucket(latitude: str) -> Column:
    """Floor a latitude to a whole degree, clamping out-of-range values to [-90, 90]."""
    return floor(greatest(least(latitude, lit(90.0)), lit(-90.0)))


def _join_bands(positions: DataFrame, bands: DataFrame) -> DataFrame:
    band = struct("band_id", "region_name", "lat_min", "lat_max", "lon_min", "lon_max")
    bands_by_bucket = (
        bands.withColumn(
            "_strip",
            explode(sequence(_latitude_bucket("lat_min"), _latitude_bucket("lat_max"))),
        )
        .groupBy("_strip")
        .agg(sort_array(collect_list(band)).alias("_bands"))
    )
    bucketed_positions = positions.withColumn("_strip", _latitude_bucket("latitude"))
    joined_df = join_dimension(
        bucketed_positions, bands_by_bucket, ["_strip"], "left", weight=size("_bands")
    )

    def contains_latitude(band: Column) -> Column:
        return (col("latitude") >= band["lat_min"]) & (
            col("latitude") < band["lat_max"]
        )

    def contains_position(band: Column) -> Column:
        within_west_bound = band["lon_min"].isNull() | (
            col("longitude") >= band["lon_min"]
        )
        within_east_bound = band["lon_max"].isNull() | (
            col("longitude") < band["lon_max"]
        )
        return contains_latitude(band) & within_west_bound & within_east_bound

    match = get(F.filter("_bands", contains_position), 0)
    fallback_region = when(exists("_bands", contains_latitude), OCEAN_REGION).otherwise(
        UNKNOWN_REGION
    )
    return joined_df.select(
        *positions.columns,
        match["band_id"].alias("band_id"),
        coalesce(match["region_name"], fallback_region).alias("region"),
    )
