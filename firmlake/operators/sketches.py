"""Approximate aggregations using small mergeable sketches. Only the sketches are shuffled, never the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.datasets import SNAPSHOT
from firmlake.functions.numbers import is_finite

SKETCH_COLUMNS = {SNAPSHOT: "date", "tipo_socio": "int", "sketch": "binary"}

# 2**15 HyperLogLog registers give a standard error of 0.6 percent.
_HLL_LG_CONFIG_K = 15
# Percentiles have a relative rank error of at most 1/2000.
_PERCENTILE_ACCURACY = 2000
# With this many counters, the frequency error is at most 0.00022 of the total row count.
_MAX_ITEMS_TRACKED = 10_000


def build_partner_sketches(partners: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the distinct (document, name) pairs per snapshot and partner type."""
    partner_key = ["documento_socio", "nome_socio"]
    sketch = F.hll_sketch_agg(F.xxhash64(*partner_key), _HLL_LG_CONFIG_K).alias(
        "sketch"
    )
    return (
        partners.dropna(subset=partner_key).groupBy(SNAPSHOT, "tipo_socio").agg(sketch)
    )


def estimate_distinct_partners(sketches: DataFrame) -> DataFrame:
    """Estimate per-snapshot and cumulative distinct partner counts by type, using only the sketches."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("tipo_socio").orderBy(SNAPSHOT)
    )
    return sketches.select(
        SNAPSHOT,
        "tipo_socio",
        F.hll_sketch_estimate("sketch").alias("partners_in_month"),
        F.hll_sketch_estimate(cumulative_sketch).alias("partners_to_date"),
    )


def estimate_capital_percentiles(
    companies: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of finite capital values per snapshot and legal form."""
    group_columns = [SNAPSHOT, "natureza_juridica"]
    estimates = F.percentile_approx(
        "capital_social", [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        companies.filter(is_finite(F.col("capital_social")))
        .groupBy(*group_columns)
        .agg(F.count("*").alias("value_count"), estimates.alias("capital"))
        .withColumn("percentile_no", F.lit(list(percentiles)))
        .select(
            *group_columns,
            "value_count",
            F.inline(F.arrays_zip("percentile_no", "capital")),
        )
        .select(*group_columns, "percentile_no", "value_count", "capital")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.0015
) -> DataFrame:
    """Return the string values estimated to exceed ``min_share`` of a column's non-null rows, per snapshot."""
    if min_share < 2 / _MAX_ITEMS_TRACKED:
        raise ValueError(
            f"the sketch cannot find all values with a share below {2 / _MAX_ITEMS_TRACKED}"
        )

    def summarize_column(name: str) -> Column:
        k = F.lit(int(2 / min_share))
        top_k = F.call_function(
            "approx_top_k", F.col(name), k, F.lit(_MAX_ITEMS_TRACKED)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("total_rows"),
            top_k.alias("leaders"),
        )

    return (
        df.groupBy(SNAPSHOT)
        .agg(F.array(*map(summarize_column, columns)).alias("summaries"))
        .select(SNAPSHOT, F.inline("summaries"))
        .select(
            SNAPSHOT,
            "column_name",
            F.inline("leaders").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("estimated_rows") > F.col("total_rows") * min_share)
        )
    )
