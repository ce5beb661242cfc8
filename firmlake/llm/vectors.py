"""Shared vector search helpers for input validation, per-cell search and top-k ranking."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.session import get_target_parallelism

Search = Callable[[pa.RecordBatch], pa.RecordBatch]
_PROBES_PER_CALL = 2048


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows where both are non-null and every component is finite.

    Valid rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    all_finite = F.forall(
        "embedding", lambda component: F.abs(component) < float("inf")
    )
    valid_df = df.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.isnotnull("vec_id") & all_finite
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def as_matrix(
    vectors: pa.Array, dimensions: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padding short vectors."""
    matrix = np.zeros((len(vectors), dimensions), dtype)
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def search_cells(
    members: DataFrame,
    probes: DataFrame,
    build_index: Callable[[pa.RecordBatch], Search],
    schema: str,
) -> DataFrame:
    """Co-partition members and probes by ``cell``, search each cell and return all results.

    ``build_index`` receives all members of a cell and returns a search function, so the caller must bound the cell
    size. Probes are streamed through that function in batches, so their number is unlimited.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed_cell = search = None
        for (cell, is_probe), cell_batches in groupby(
            _split_by_cell_and_role(batches), _cell_and_role
        ):
            if not is_probe:
                indexed_cell = cell
                search = build_index(pa.concat_batches(list(cell_batches)))
            elif cell == indexed_cell:
                yield from map(search, cell_batches)

    num_partitions = get_target_parallelism(members.sparkSession)
    combined = members.withColumn("probing", F.lit(0)).unionByName(
        probes.withColumn("probing", F.lit(1)), True
    )
    partitioned = combined.repartitionById(
        num_partitions, F.pmod("cell", F.lit(num_partitions)).cast("int")
    )
    return partitioned.sortWithinPartitions("cell", "probing").mapInArrow(
        search_partition, schema
    )


def _cell_and_role(run: pa.RecordBatch) -> tuple[int, int]:
    return run["cell"][0].as_py(), run["probing"][0].as_py()


def _split_by_cell_and_role(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_starts = (
            np.flatnonzero(
                np.diff(batch["cell"].to_numpy()) | np.diff(batch["probing"].to_numpy())
            )
            + 1
        )
        bounds = {
            *group_starts.tolist(),
            *range(0, len(batch), _PROBES_PER_CALL),
            len(batch),
        }
        yield from (batch[start:end] for start, end in pairwise(sorted(bounds)))


def top_k_per_query(
    candidates: DataFrame, query_col: str, order_by: Column, k: int
) -> DataFrame:
    """Return the top ``k`` rows per query with ``rank``, ties broken by smaller id. Tasks prune before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy(query_col).orderBy(order_by, "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)
