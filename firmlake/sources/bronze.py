"""Bronze layer: raw registry data, stored as one uncompressed text file per page.

Files are stored at ``<root>/<dataset>/snapshot_date=<date>/<dataset><page>.csv``. They keep the source
encoding, with line endings normalized to LF. Unlike the archives they are splittable, so downstream jobs can
read even a single large page in parallel.
"""

from __future__ import annotations

import posixpath
from codecs import BOM_UTF8
from collections.abc import Collection, Iterator, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.datasets import DATASETS, SNAPSHOT, SOURCE_ENCODING, to_ddl
from firmlake.functions.paths import bronze_file_name
from firmlake.sources import folders
from firmlake.sources.archives import CorruptArchiveError, read_blocks
from firmlake.sources.files import STREAM_OPTIONS, list_files, map_files, write_file
from firmlake.sources.snapshots import create_empty_df, read_snapshots, list_snapshots
from firmlake.workspace import materialize

LINE_TABLE_COLUMNS = {
    SNAPSHOT: "date",
    "page": "bigint",
    "line_no": "bigint",
    "landed_at": "timestamp_ltz",
    "raw_line": "binary",
}
_PAGE_FILE_PATTERN = rf"/(?:{'|'.join(DATASETS)})(-?[0-9]+)\.csv\z"
_COMPLETE = "complete"
_TEXT_COLUMNS = {"value": "string", SNAPSHOT: "date"}
_LINE_COLUMNS = {SNAPSHOT: "date", "page": "string", "line_text": "string"}


class IncompleteLandingError(Exception):
    """Raised when a snapshot's pages may be incomplete or mix two source versions."""


def downloads_folder(root: str) -> str:
    """Return the folder for downloaded archives."""
    return f"{root.rstrip('/')}/archives"


def outcomes_folder(root: str) -> str:
    """Return the folder where the landing stream records each archive's outcome."""
    return f"{root.rstrip('/')}/outcomes"


def write_report(outcomes_df: DataFrame, root: str) -> DataFrame:
    """Write a run's per-page outcomes to a new folder under ``<root>/reports`` and read them back."""
    folder = folders.new_result_folder(f"{root.rstrip('/')}/reports")
    outcomes_df.write.parquet(folder)
    return outcomes_df.sparkSession.read.schema(outcomes_df.schema).parquet(folder)


def record_landing(
    spark: SparkSession, root: str, snapshot: date, complete: bool
) -> None:
    """Record a snapshot's landing status: open before its pages are replaced, complete afterwards."""
    folders.write_text(
        spark, _landing_status_path(root, snapshot), _COMPLETE if complete else "open"
    )


def is_landing_incomplete(spark: SparkSession, root: str, snapshot: date) -> bool:
    """Return whether the snapshot's latest landing started but did not complete."""
    status_path = _landing_status_path(root, snapshot)
    return (
        folders.exists(spark, status_path)
        and folders.read_text(spark, status_path) != _COMPLETE
    )


def require_complete_landings(
    spark: SparkSession, folder: str, snapshots: Collection[date]
) -> None:
    """Raise if any snapshot's landing is incomplete. ``folder`` may be a dataset or snapshot folder."""
    root, dataset_name = posixpath.split(
        folders.qualify_path(spark, folder).partition(f"/{SNAPSHOT}=")[0]
    )
    if incomplete := [
        str(day)
        for day in sorted(snapshots)
        if dataset_name in DATASETS and is_landing_incomplete(spark, root, day)
    ]:
        raise IncompleteLandingError(
            f"the last landing of {', '.join(incomplete)} did not complete; run the month again"
        )


def _landing_status_path(root: str, snapshot: date) -> str:
    return f"{root.rstrip('/')}/landings/{snapshot.isoformat()}"


def land_archives(archives_df: DataFrame, root: str) -> DataFrame:
    """Extract each archive to the bronze file for its ``dataset``, ``snapshot_date`` and ``page``.

    Adds ``bronze_file`` and, for corrupt archives, ``error``. A file is committed only after all checksums
    pass and overwrites any previous version, so the operation is idempotent. A corrupt archive leaves the
    existing file unchanged. The result is lazy: files are written only when an action runs on it.
    """

    def extract_archive(row: dict) -> Iterator[dict]:
        try:
            write_file(row["bronze_file"], _iter_file_content(row["archive"]))
            yield {"error": None}
        except CorruptArchiveError as exc:
            yield {"error": f"corrupt archive: {exc}"}

    bronze_file = F.concat_ws(
        "/",
        F.lit(folders.qualify_path(archives_df.sparkSession, root)),
        "dataset",
        F.concat(F.lit(f"{SNAPSHOT}="), F.col(SNAPSHOT).cast("string")),
        bronze_file_name(F.col("dataset"), F.col("page")),
    )
    targets_df = archives_df.withColumn("bronze_file", bronze_file)
    return map_files(
        targets_df,
        extract_archive,
        targets_df.drop("archive", "error").columns,
        "error string",
    )


def _iter_file_content(archive: bytes | str) -> Iterator[bytes]:
    chunks = (
        block.text.encode(SOURCE_ENCODING)
        for block in read_blocks(archive)
        if block.text
    )
    first_chunk = next(chunks, b"")
    # Line readers strip one leading byte order mark, so add another to preserve the first line's own.
    yield BOM_UTF8 + first_chunk if first_chunk.startswith(BOM_UTF8) else first_chunk
    yield from chunks


def truncate_stale_pages(snapshot_folders: list[str], landed_df: DataFrame) -> None:
    """Truncate page files left by previous runs that are not in ``landed_df``."""

    def truncate_page(row: dict) -> Iterator[dict]:
        yield {"size_bytes": write_file(row["bronze_file"], [])}

    pages_df = list_files(landed_df.sparkSession, snapshot_folders).select(
        F.col("uri").alias("bronze_file")
    )
    stale_df = pages_df.filter(F.col("bronze_file").rlike(_PAGE_FILE_PATTERN)).join(
        landed_df, "bronze_file", "left_anti"
    )
    map_files(stale_df, truncate_page, [], "size_bytes bigint").write.format(
        "noop"
    ).mode("append").save()


def read_lines(
    spark: SparkSession,
    folder: str,
    snapshots: Collection[date] | None = None,
    encoding: str = SOURCE_ENCODING,
) -> DataFrame:
    """Return the ``snapshot_date``, ``page`` and decoded ``line_text`` of every line in a dataset folder.

    An unpartitioned folder requires exactly one snapshot, which is assigned to all of its lines.
    """
    available = list_snapshots(spark, folder)
    if selected := [day for day in available if snapshots is None or day in snapshots]:
        return _decode_lines(
            read_snapshots(spark, folder, _TEXT_COLUMNS, selected, "text"), encoding
        )
    if available or (unpartitioned_df := spark.read.text(folder)).isEmpty():
        return create_empty_df(spark, _LINE_COLUMNS)
    if len(snapshots or ()) != 1:
        raise ValueError(
            f"{folder} has no {SNAPSHOT}= folders; name the one snapshot that its files belong to"
        )
    return _decode_lines(
        unpartitioned_df.withColumn(SNAPSHOT, F.lit(min(snapshots))), encoding
    )


def stream_lines(
    spark: SparkSession, folder: str, encoding: str = SOURCE_ENCODING
) -> DataFrame:
    """Streaming version of :func:`read_lines` that picks up files as they arrive."""
    reader = spark.readStream.schema(to_ddl(_TEXT_COLUMNS)).options(**STREAM_OPTIONS)
    return _decode_lines(reader.text(folder), encoding)


def stream_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming version of :func:`read_numbered_lines`. Streams cannot number lines, so ``line_no`` is null."""
    return (
        spark.readStream.schema(to_ddl(_TEXT_COLUMNS))
        .options(**STREAM_OPTIONS)
        .text(folder)
        .select(
            SNAPSHOT, F.lit(None).cast("bigint").alias("line_no"), *_raw_line_columns()
        )
        .select(*LINE_TABLE_COLUMNS)
    )


def list_landings(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Return the ``snapshot_date`` and ``landed_at`` of every file under ``roots`` without opening any."""
    snapshot = F.regexp_extract("uri", f"/{SNAPSHOT}=([0-9-]+)/[^/]+$", 1).try_cast(
        "date"
    )
    return list_files(spark, roots).select(
        snapshot.alias(SNAPSHOT), F.col("modified").alias("landed_at")
    )


def _extract_page() -> Column:
    return F.regexp_extract("_metadata.file_path", _PAGE_FILE_PATTERN, 1)


def _raw_line_columns() -> list[Column]:
    return [
        _extract_page().try_cast("bigint").alias("page"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").cast("binary").alias("raw_line"),
    ]


def _decode_lines(text_df: DataFrame, encoding: str) -> DataFrame:
    # The text source returns each line's bytes unchanged, regardless of encoding.
    line = F.decode(F.col("value").cast("binary"), encoding)
    return text_df.select(
        SNAPSHOT, _extract_page().alias("page"), line.alias("line_text")
    )


def read_numbered_lines(
    spark: SparkSession, folder: str, snapshots: Collection[date] | None = None
) -> DataFrame:
    """Read a dataset's files as a line table: snapshot, ``page``, ``line_no``, ``landed_at`` and ``raw_line``.

    Lines are numbered within each file split, so the window only runs over per-split line counts.
    """
    if not any(
        snapshots is None or day in snapshots for day in list_snapshots(spark, folder)
    ):
        return create_empty_df(spark, LINE_TABLE_COLUMNS)
    lines_df = materialize(
        read_snapshots(spark, folder, _TEXT_COLUMNS, snapshots, "text").select(
            SNAPSHOT,
            *_raw_line_columns(),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    splits_df = lines_df.groupBy("file", "split").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file").orderBy("split"))
    offsets_df = splits_df.select(
        "file", "split", (last_line_no - F.col("last_serial")).alias("shift")
    )
    return lines_df.join(offsets_df, ["file", "split"]).select(
        SNAPSHOT,
        "page",
        (F.col("serial") + F.col("shift")).alias("line_no"),
        "landed_at",
        "raw_line",
    )


def with_line_text(lines_df: DataFrame) -> DataFrame:
    """Add a ``line_text`` column by decoding ``raw_line``."""
    return lines_df.withColumn("line_text", F.decode("raw_line", SOURCE_ENCODING))
