"""Input tables in a data directory. Each is `<name>.parquet`, a single file or a directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nadirflow import schemas
from nadirflow.sources import files

# Default micro-batch size for file sources: about two input splits per core.
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Read Parquet files as a stream of size-limited micro-batches, oldest file first."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    else:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", num_cores * _BATCH_BYTES_PER_CORE)
    if files.is_file(spark, path):
        # The streaming file source accepts a directory or a glob, but not a single file path.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path).select(*schema.names)


@dataclass(frozen=True)
class InputTable:
    """A table with a declared schema. A missing table is an error, never an empty result."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, max_files: int | None = None
    ) -> DataFrame:
        """Read the table as a streaming DataFrame."""
        return stream_parquet(spark, self.path(data_dir), self.schema, max_files)


POSITIONS = InputTable("vehicle_positions", schemas.POSITION)
MESSAGES = InputTable("telemetry_messages", schemas.ENVELOPE)
POLLS = InputTable("api_polls", schemas.POLL)
ATTEMPTS = InputTable("ingest_batches", schemas.BATCH_ATTEMPT)
REVIEWS = InputTable("position_reviews", schemas.REVIEW)
BANDS = InputTable("region_bands", schemas.REGION_BAND)
SITES = InputTable("ground_sites", schemas.GROUND_SITE)
