"""Binary search in an array column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, get, least, lit, when

from nadirflow.functions.evaluation import evaluate_once


def with_upper_bound_index(
    df: DataFrame, output_col: str, array_col: str, value: Column, max_length: int
) -> DataFrame:
    """Replace `array_col` with `output_col`, the index of its first element greater than `value`.

    The array must be sorted in ascending order. If no element is greater, the index is the array
    length, or `max_length` for a null array. The search is unrolled because a lambda would fall
    back from codegen and copy the array for every row.
    """
    length = coalesce(array_size(array_col), lit(max_length))
    df = df.withColumn(output_col, lit(0))
    for power in reversed(range(max_length.bit_length())):
        next_index = least(col(output_col) + 2**power, length)
        exceeds_value = get(array_col, next_index - 1) > value
        df = df.withColumn(
            output_col, when(exceeds_value, col(output_col)).otherwise(next_index)
        )
    return evaluate_once(df.drop(array_col), output_col, col(output_col))
