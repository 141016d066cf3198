"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def evaluate_once(rows: DataFrame, name: str, costly: Column) -> DataFrame:
    """Add a column that downstream filters can read without recomputing its expression.

    Predicate pushdown through a projection inlines the projected expression at every reference.
    The explode prevents this, since Spark can't push a filter below a generator whose output it
    references.
    """
    return rows.withColumn(name, costly).withColumn(name, explode(array(name)))
