"""Compute exact row numbers in sort order without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.skew import with_group_offset
from firmlake.workspace import materialize


def with_position(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group. Rows are range-partitioned and sorted within partitions."""
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    indexed = with_group_offset(partitioned, group_by, order_by, F.col("_range"))
    return indexed.select(*df.columns, F.col("rows_before").alias("position"))
