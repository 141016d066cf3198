import pyarrow as pa
import pytest
from pyspark.sql.functions import col, least, lit

from nadirflow.operators.groups import find_group_starts, map_groups
from nadirflow.session import overridden
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize("rows_at_once", [1, 20, 1000])
def test_groups_are_complete_and_sorted_for_any_batch_size(spark, rows_at_once):
    def collect_group_members(batch):
        group_starts = find_group_starts(batch, ["key"])
        members = pa.ListArray.from_arrays([*group_starts, batch.num_rows], batch["id"])
        return pa.record_batch(
            {"key": batch["key"].take(group_starts), "members": members}
        )

    input_df = spark.range(200, 0, -1).withColumn("key", least(col("id") % 40, lit(25)))
    schema = "key long, members array<long>"
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        grouped_df = map_groups(
            input_df, ["key"], ["id"], collect_group_members, schema, rows_at_once
        )
        assert collect_sorted_rows(grouped_df) == [
            (key, [n for n in range(1, 201) if min(n % 40, 25) == key])
            for key in range(26)
        ]
