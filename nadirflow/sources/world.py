"""Coarse default world regions, used when no region bands table is provided."""

from pyspark.sql import DataFrame, SparkSession

from nadirflow.schemas import REGION_BAND

# Default regions in lookup order: latitude range, longitude range (None matches any), and name.
WORLD_REGIONS = (
    (-90.0, -60.0, None, None, "Antarctica"),
    (-60.0, -30.0, None, None, "Southern Ocean"),
    (-30.0, 0.0, -180.0, -90.0, "South America"),
    (-30.0, 0.0, -90.0, 20.0, "South America / Atlantic"),
    (-30.0, 0.0, 20.0, 60.0, "Africa / Indian Ocean"),
    (-30.0, 0.0, 60.0, 180.0, "Australia / Pacific"),
    (0.0, 30.0, -180.0, -90.0, "Pacific Ocean"),
    (0.0, 30.0, -90.0, -20.0, "Central America / Caribbean"),
    (0.0, 30.0, -20.0, 20.0, "Atlantic Ocean"),
    (0.0, 30.0, 20.0, 60.0, "Africa / Middle East"),
    (0.0, 30.0, 60.0, 100.0, "Indian Ocean"),
    (0.0, 30.0, 100.0, 180.0, "Southeast Asia / Pacific"),
    (30.0, 60.0, -180.0, -120.0, "North Pacific"),
    (30.0, 60.0, -120.0, -60.0, "North America"),
    (30.0, 60.0, -60.0, 0.0, "North Atlantic"),
    (30.0, 60.0, 0.0, 40.0, "Europe"),
    (30.0, 60.0, 40.0, 80.0, "Central Asia"),
    (30.0, 60.0, 80.0, 140.0, "East Asia"),
    (30.0, 60.0, 140.0, 180.0, "North Pacific"),
    (60.0, 90.0, None, None, "Arctic Ocean / Northern regions"),
)


def world_bands(spark: SparkSession) -> DataFrame:
    """Return the default regions as a DataFrame of region bands."""
    bands = [(band_id, *region) for band_id, region in enumerate(WORLD_REGIONS, 1)]
    return spark.createDataFrame(bands, REGION_BAND)
