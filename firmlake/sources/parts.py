"""Write Parquet part files directly into a caller-specified folder."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.sources import folders
from firmlake.sources.files import (
    repartition_across_cores,
    list_files,
    map_files,
    read_file,
    write_file,
)
from firmlake.workspace import create_working_folder

# Spark part file names contain the task number, the job ID and a per-task file counter.
_PART_FILE_PATTERN = r"\A.*/part-([0-9]+)-.*-c([0-9]+)\.[^/]*\z"


def replace_part_files(df: DataFrame, folder: str, prefix: str) -> None:
    """Replace the ``<prefix>-<n>.parquet`` files in a folder with the contents of ``df``.

    Overwriting the whole folder could delete unrelated data if the path were mistyped. Instead, the data is fully
    staged first, then each staged file replaces the file with the same number, and leftover files are replaced with
    empty Parquet files. Raises ``FileExistsError`` if the folder contains any other non-hidden file.
    """
    spark = df.sparkSession
    root = folders.qualify_path(spark, folder)
    staging_folder = create_working_folder(spark, prefix)
    empty_part_folder = create_working_folder(spark, "blank")
    existing_df = list_files(spark, [root]).select(
        F.substr("uri", F.lit(len(root) + 2)).alias("name")
    )
    if unexpected_file := existing_df.filter(
        ~F.col("name").rlike(rf"\A{prefix}-[0-9-]+\.parquet\z")
    ).first():
        raise FileExistsError(
            f"{folder} holds {unexpected_file.name}, which this job did not write"
        )

    df.write.mode("append").parquet(staging_folder)
    df.limit(0).write.mode("append").parquet(empty_part_folder)
    (empty_part_name,) = folders.list_child_names(spark, empty_part_folder, "*.parquet")

    def copy_part(part: dict) -> Iterator[dict]:
        yield {
            "size_bytes": write_file(
                f"{root}/{part['name']}",
                read_file(part["uri"] or f"{empty_part_folder}/{empty_part_name}"),
            )
        }

    target_name = F.regexp_replace("uri", _PART_FILE_PATTERN, f"{prefix}-$1-$2.parquet")
    parts_df = repartition_across_cores(
        list_files(spark, [staging_folder])
        .select(target_name.alias("name"), "uri")
        .join(existing_df, "name", "full")
    )
    map_files(parts_df, copy_part, [], "size_bytes bigint").write.format("noop").mode(
        "append"
    ).save()
