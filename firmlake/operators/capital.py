"""Exact order statistics for share capital, computed without collecting a whole group in a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.datasets import SNAPSHOT
from firmlake.functions.numbers import is_finite
from firmlake.operators.skew import lookup, with_group_offset
from firmlake.workspace import materialize

# There are 2**23 float32 values between x and 2x, so each bucket holds fewer than 400,000 distinct values.
_BUCKETS_PER_DOUBLING = 32


def _rank_amounts(companies: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return each group's distinct ``amount`` values with their ``count``, ``rows_before`` and ``group_rows``."""
    amount_counts = companies.groupBy(
        *group_cols, F.col("capital_social").cast("double").alias("amount")
    ).count()
    bucket = F.floor(F.log2("amount") * _BUCKETS_PER_DOUBLING)
    return with_group_offset(
        materialize(amount_counts), group_cols, ["amount"], bucket, weight="count"
    )


def _median() -> Column:
    """Compute the median of ranked amounts by averaging the one or two values at the group's midpoint."""
    start = F.col("rows_before")
    end = F.col("rows_before") + F.col("count")
    return F.avg(
        F.when(F.col("group_rows").between(2 * start, 2 * end), F.col("amount"))
    )


def compute_concentration(companies: DataFrame) -> DataFrame:
    """Compute total and median capital, the top 1% share and the Gini index per snapshot and size code."""
    group_cols = [SNAPSHOT, "cod_porte"]
    capital = F.col("capital_social")
    amount, count, rows_before, group_rows = map(
        F.col, ["amount", "count", "rows_before", "group_rows"]
    )
    top_percent_count = F.greatest(
        F.lit(0),
        F.least(count, rows_before + count - group_rows + F.ceil(group_rows / 100)),
    )
    total = F.sum(amount * count)
    return (
        _rank_amounts(companies.filter(is_finite(capital) & (capital >= 0)), group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum(count).alias("company_rows"),
            total.alias("total_capital"),
            _median().alias("median_capital"),
            F.try_divide(F.sum(amount * top_percent_count), total).alias("top_share"),
            F.try_divide(
                F.sum(amount * count * (2 * rows_before + count - group_rows)),
                F.sum(count) * total,
            ).alias("gini"),
        )
    )


def find_outliers(companies: DataFrame, factor: float = 100) -> DataFrame:
    """Return rows whose capital is negative, or positive and at least ``factor`` times above or below the peer median.

    Peers share the same snapshot, legal form and size code.
    """
    peer_keys = [SNAPSHOT, "natureza_juridica", "cod_porte"]
    capital = F.col("capital_social").cast("double")
    median = F.col("peer_median")
    finite_df = companies.filter(is_finite(capital))
    medians = (
        _rank_amounts(finite_df.filter(capital > 0), peer_keys)
        .groupBy(*peer_keys)
        .agg(_median().alias("peer_median"))
    )
    reason = (
        F.when(capital < 0, "negative")
        .when(capital >= median * factor, "high")
        .when((capital > 0) & (capital * factor <= median), "low")
    )
    flagged_df = lookup(finite_df, materialize(medians), peer_keys, "left").withColumn(
        "reason", reason
    )
    return flagged_df.filter(F.col("reason").isNotNull()).select(
        SNAPSHOT, "cnpj", "capital_social", median, "reason"
    )
