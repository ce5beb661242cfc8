"""Skew-resistant joins, ranking, pair generation and row replication for tables with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.session import get_target_parallelism
from firmlake.workspace import materialize, materialize_with_count

_COPIES_PER_CHUNK = 10_000
TILE_ROWS = 256


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key, using null-safe equality.

    AQE splits a skewed partition only if both join sides come directly from a shuffle. A plain join with an
    aggregate on the same keys prevents this, because Spark fuses the aggregate into the join stage. Null-safe
    join keys force a separate shuffle on each side, so skew handling applies. A small table is still
    broadcast once Spark has checked its size.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def replicate_rows(rows: DataFrame, count_col: str, keys: Sequence[str]) -> DataFrame:
    """Replicate each row ``count_col`` times (at least once), numbering the copies in ``copy_no``.

    Copies are generated in chunks of bounded size. The first chunk stays in the row's partition; only the extra
    chunks of high-count rows are shuffled across tasks.
    """
    extra_starts = F.sequence(
        F.lit(_COPIES_PER_CHUNK + 1), count_col, F.lit(_COPIES_PER_CHUNK)
    )
    extra_chunks = rows.filter(F.col(count_col) > _COPIES_PER_CHUNK).withColumn(
        "_start", F.explode(extra_starts)
    )
    chunks = rows.withColumn("_start", F.lit(1)).union(
        extra_chunks.repartition(*keys, "_start")
    )
    copy_numbers = F.sequence(
        "_start", F.least(count_col, F.col("_start") + (_COPIES_PER_CHUNK - 1))
    )
    return chunks.withColumn("copy_no", F.explode(copy_numbers)).drop("_start")


def with_group_offset(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    band: Column,
    weight: str | None = None,
    bands_wanted: Column | None = None,
) -> DataFrame:
    """Add each row's exact offset within its group (``rows_before``) and the group size (``group_rows``).

    ``band`` must split ``order`` into contiguous ranges that each fit in one task. Rows are sorted only within
    their band, and only the band totals go through a group-wide window. Each row counts ``weight`` times.
    ``bands_wanted`` is a predicate on ``band_start`` and ``group_rows`` that prunes bands before sorting.
    ``rows`` is scanned twice, so it should be materialized.
    """
    banded = rows.withColumns(
        {"_band": band, "_weight": F.col(weight) if weight else F.lit(1)}
    )
    group_window = Window.partitionBy(*group)
    band_totals = banded.groupBy(*group, "_band").agg(F.sum("_weight").alias("_weight"))
    bands = band_totals.select(
        *group,
        "_band",
        _preceding_weight(group_window.orderBy("_band")).alias("band_start"),
        F.sum("_weight").over(group_window).alias("group_rows"),
    )
    bands = materialize(bands if bands_wanted is None else bands.filter(bands_wanted))
    offset_in_band = _preceding_weight(
        Window.partitionBy(*group, "_band").orderBy(*order)
    )
    ranked = lookup(banded, bands, [*group, "_band"]).withColumn(
        "rows_before", F.col("band_start") + offset_in_band
    )
    return ranked.drop("_band", "_weight", "band_start")


def _preceding_weight(ordered_window: Window) -> Column:
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum("_weight").over(cumulative_window) - F.col("_weight")


def tiled_pairs(rows: DataFrame, key: str, member: str) -> DataFrame:
    """Return all pairs ``a < b`` of distinct ``member`` values that share a ``key``.

    The self-join of a hot key is split into tiles of a few hundred members per side to spread it across tasks.
    """
    key_counts = rows.groupBy(key).count().filter(F.col("count") > 1)
    num_salts = F.ceil(F.col("count") / TILE_ROWS)
    salted = lookup(rows, key_counts, [key]).withColumn(
        "strip", F.pmod(F.xxhash64(member), num_salts)
    )
    salt = F.col("strip")
    tile_keys = [key, "row", "column"]
    left = salted.select(
        key,
        salt.alias("row"),
        F.explode(F.sequence(salt, num_salts - 1)).alias("column"),
        F.col(member).alias("a"),
    )
    right = salted.select(
        key,
        F.explode(F.sequence(F.lit(0), salt)).alias("row"),
        salt.alias("column"),
        F.col(member).alias("b"),
    )
    num_tasks = get_target_parallelism(rows.sparkSession)
    pairs = (
        left.repartition(num_tasks, *tile_keys)
        .hint("merge")
        .join(right.repartition(num_tasks, *tile_keys), tile_keys)
    )
    is_canonical_pair = (F.col("row") < F.col("column")) | (F.col("a") < F.col("b"))
    return pairs.filter(is_canonical_pair).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join two materialized tables that may both be skewed on the same key.

    Spark sizes tasks by their input, so a single task would compute a hot key's entire cross product. Salting both
    sides splits it into tiles of a few hundred rows per side.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    counts = {"_rows": F.count_if("_left"), "_columns": F.count_if(~F.col("_left"))}
    grids = tagged_keys.groupBy(*keys).agg(
        *(F.ceil(count / TILE_ROWS).alias(name) for name, count in counts.items())
    )
    hot_keys, hot_key_count = materialize_with_count(
        grids.filter(F.col("_rows") * F.col("_columns") > 1)
    )
    if not hot_key_count:
        return left.join(right, list(keys))
    tile_keys = [*keys, "_row", "_column"]
    num_tasks = get_target_parallelism(left.sparkSession)

    def assign_tiles(df: DataFrame, salt_axis: str, replica_axis: str) -> DataFrame:
        salt = F.zeroifnull(
            F.pmod(F.xxhash64(*df.columns), F.col(f"{salt_axis}s"))
        ).alias(salt_axis)
        all_salts = F.explode(
            F.sequence(F.lit(0), F.zeroifnull(F.col(f"{replica_axis}s") - 1))
        ).alias(replica_axis)
        return (
            lookup(df, hot_keys, keys, "left")
            .select(*df.columns, salt, all_salts)
            .repartition(num_tasks, *tile_keys)
        )

    left_tiled = assign_tiles(left, "_row", "_column")
    right_tiled = assign_tiles(right, "_column", "_row")
    return left_tiled.hint("merge").join(right_tiled, tile_keys).drop("_row", "_column")
