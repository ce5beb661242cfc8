"""Working folders and intermediate tables on the cluster's shared checkpoint storage.

Intermediate results are materialized as Parquet. They survive executor loss and, unlike a
checkpointed DataFrame, are read back with accurate size statistics, so Spark plans the joins of an
iterative job from actual sizes instead of estimates that compound with every iteration.
"""

from __future__ import annotations

import tempfile
import uuid
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from firmlake.sources import folders

_CHECKPOINT_FOLDERS: WeakKeyDictionary[DataFrame, list[str]] = WeakKeyDictionary()


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="firmlake-"))
    return sc.getCheckpointDir()


def create_working_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder for the lifetime of the Spark application."""
    return folders.create_temp_folder(
        spark, f"{get_checkpoint_root(spark)}/firmlake-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate their lineage."""
    spark = rows.sparkSession
    path = create_working_folder(spark, "step")
    rows.write.mode("append").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return _read_materialized(rows, [path])


def union_materialized(*dfs: DataFrame) -> DataFrame:
    """Union any number of materialized DataFrames with the same schema in a single scan."""
    return _read_materialized(
        dfs[0], [path for df in dfs for path in _CHECKPOINT_FOLDERS[df]]
    )


def release(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        for path in _CHECKPOINT_FOLDERS.pop(df, ()):
            folders.delete_temp_folder(df.sparkSession, path)


def _read_materialized(template_df: DataFrame, paths: list[str]) -> DataFrame:
    materialized_df = template_df.sparkSession.read.schema(template_df.schema).parquet(
        *paths
    )
    _CHECKPOINT_FOLDERS[materialized_df] = paths
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate the named aggregates over them in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


def materialize_with_count(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them, or those that satisfy ``where``, in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        rows, count=F.count("*") if where is None else F.count_if(where)
    )
    return materialized_df, metrics["count"]
