"""Read ZIP archives as DataFrames.

An *archives* DataFrame has one row per archive: ``archive_path`` holds its name, and ``archive`` holds either
its bytes or its file URI. Files are streamed, so they can be any size. An archive is considered corrupt
unless it is a complete ZIP whose members all decompress and pass checksum validation. Member names are used
only for reporting, never as paths.
"""

from __future__ import annotations

import io
import logging
import zipfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.datasets import SOURCE_ENCODING
from firmlake.operators.skew import lookup
from firmlake.sources import folders
from firmlake.sources.files import (
    CHUNK_BYTES,
    STREAM_OPTIONS,
    StorageError,
    StoredFile,
    repartition_across_cores,
    list_files,
    map_files,
)
from firmlake.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

# Constants from the ZIP end of central directory (EOCD) record.
_END_RECORD_SIGNATURE = b"PK\x05\x06"
_MAX_END_RECORD_BYTES = 22 + 0xFFFF
_ZIP64_COUNT_SENTINEL = 0xFFFF

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)
_MAX_LOGGED_FAILURES = 1000
_BLOCK_SCHEMA = "member_no int, member_name string, first_line bigint, text string"
_SPLIT_SCHEMA = "first_member int, last_member int, large boolean"
_INSPECTION_SCHEMA = "error string, member_count bigint, unpacked_bytes bigint, line_count bigint, unsafe_members bigint"


class CorruptArchiveError(Exception):
    """Raised when an archive cannot be fully decompressed."""


class Block(NamedTuple):
    """A chunk of complete, LF-terminated lines from one member. An empty block marks the start of each member."""

    member_no: int
    member: zipfile.ZipInfo
    text: str


def read_blocks(
    archive: bytes | str,
    verbatim: bool = False,
    first_member: int = 1,
    last_member: int | None = None,
) -> Iterator[Block]:
    """Yield the text of an archive's members in blocks of about 1 MB, or raise :class:`CorruptArchiveError`.

    If ``verbatim`` is set, line endings are not normalized to LF and no trailing newline is added.
    """
    with _open_archive(archive) as (zip_file, members):
        for member_no, member in enumerate(
            members[first_member - 1 : last_member], start=first_member
        ):
            yield Block(member_no, member, "")
            with io.TextIOWrapper(
                zip_file.open(member), SOURCE_ENCODING, newline="" if verbatim else None
            ) as reader:
                while text := reader.read(CHUNK_BYTES) + reader.readline():
                    yield Block(
                        member_no,
                        member,
                        text if verbatim or text.endswith("\n") else text + "\n",
                    )


@contextmanager
def _open_archive(
    archive: bytes | str,
) -> Iterator[tuple[zipfile.ZipFile, list[zipfile.ZipInfo]]]:
    """Yield an open archive and its members. Corruption found while it is open raises :class:`CorruptArchiveError`."""
    with (
        io.BytesIO(archive) if isinstance(archive, bytes) else StoredFile(archive)
    ) as file:
        try:
            zip_file = zipfile.ZipFile(file)
            _validate_entry_count(file, len(zip_file.infolist()))
            yield zip_file, [
                entry
                for entry in zip_file.infolist()
                if not entry.orig_filename.endswith("/")
            ]
        except (StorageError, MemoryError):
            raise
        except Exception as exc:
            # Catch broadly: the decompressor and header parser raise many exception types on corrupt input.
            raise CorruptArchiveError(f"{type(exc).__name__}: {exc}") from exc


def _validate_entry_count(file: BinaryIO, actual_count: int) -> None:
    """Check the entry count against the EOCD record.

    A corrupt length field in the central directory makes ``zipfile`` silently skip all later entries.
    """
    file.seek(max(file.seek(0, io.SEEK_END) - _MAX_END_RECORD_BYTES, 0))
    end_record = file.read().rpartition(_END_RECORD_SIGNATURE)[2]
    expected_count = int.from_bytes(end_record[6:8], "little")
    if actual_count < expected_count < _ZIP64_COUNT_SENTINEL:
        raise zipfile.BadZipFile(
            f"the directory lists {actual_count} of {expected_count} entries"
        )


def from_table(df: DataFrame) -> DataFrame:
    """Build an archives DataFrame from a table or stream that stores archive content in ``zip_bytes``."""
    return df.select("archive_path", F.col("zip_bytes").alias("archive"))


def list_archives(
    spark: SparkSession, folder: str, subfolders: Sequence[str] = ("",)
) -> DataFrame:
    """List all files under ``folder``, or the given ``subfolders``, as archives named by relative path."""
    if not folders.exists(spark, folder):
        raise FileNotFoundError(folder)
    files = list_files(spark, [f"{folder}/{name}" for name in subfolders])
    return repartition_across_cores(_to_archive_rows(files, "uri", folder))


def list_empty_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the zero-byte files under ``folder``, which :func:`stream_archives` does not detect."""
    return _to_archive_rows(
        list_files(spark, [folder]).filter(F.col("size_bytes") == 0), "uri", folder
    )


def stream_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Stream non-empty files arriving under ``folder`` as archives. Files must be written atomically."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    recursive_reader = reader.options(recursiveFileLookup=True, **STREAM_OPTIONS)
    return _to_archive_rows(recursive_reader.load(folder), "path", folder)


def _to_archive_rows(files: DataFrame, uri_column: str, folder: str) -> DataFrame:
    relative_path = F.substr(
        uri_column, F.lit(len(folders.qualify_path(files.sparkSession, folder)) + 2)
    )
    return files.select(
        relative_path.alias("archive_path"), F.col(uri_column).alias("archive")
    )


def inspect_archives(archives: DataFrame, passthrough_columns: list[str]) -> DataFrame:
    """Decompress each archive without storing its content. Return its statistics, or an ``error`` if corrupt."""

    def inspect_archive(row: dict) -> Iterator[dict]:
        members, line_count = {}, 0
        try:
            for block in read_blocks(row["archive"]):
                members[block.member_no] = block.member
                line_count += block.text.count("\n")
        except CorruptArchiveError as exc:
            yield {"error": str(exc)}
            return
        names = [member.orig_filename for member in members.values()]
        yield {
            "member_count": len(members),
            "unpacked_bytes": sum(member.file_size for member in members.values()),
            "line_count": line_count,
            "unsafe_members": sum(
                name.startswith("/") or ".." in name.split("/") for name in names
            ),
        }

    return map_files(archives, inspect_archive, passthrough_columns, _INSPECTION_SCHEMA)


class ArchiveScan(NamedTuple):
    lines: DataFrame
    corrupt: DataFrame


def scan_archives(
    archives: DataFrame, strict: bool = False, large_bytes: int = 64 << 20
) -> ArchiveScan:
    """Return the lines of all valid archives, tagged with their source member, and the paths of corrupt archives.

    The unit of work is a split: consecutive members totalling less than ``large_bytes``, so multiple tasks can read
    one archive. A member of at least that size gets its own split. A single task must decompress it, but its blocks
    are then repartitioned across all tasks.

    A checksum can only be verified once a member is fully read, so a first pass validates the splits without storing
    any text, and a corrupt archive produces no lines. If ``strict`` is set, it raises :class:`CorruptArchiveError`.
    """
    has_error = F.col("error").isNotNull()
    is_large = F.col("large")
    splits = repartition_across_cores(plan_archive_splits(archives, large_bytes))
    splits = map_files(splits, _validate_split, splits.columns, "error string")
    splits, metrics = materialize_with_metrics(
        splits, failed=F.count_if(has_error), large=F.count_if(is_large)
    )
    corrupt = (
        splits.filter(has_error)
        .groupBy("archive_path")
        .agg(F.min_by("error", "first_member").alias("error"))
    )
    if metrics["failed"]:
        log_failures(corrupt)
        if strict:
            raise CorruptArchiveError(
                f"{corrupt.count()} corrupt archives, such as {corrupt.first().archive_path}"
            )
        splits = lookup(
            splits,
            splits.filter(has_error).select("archive_path"),
            ["archive_path"],
            "left_anti",
        )
    blocks = _read_numbered_blocks(splits.filter(~is_large))
    if metrics["large"]:
        blocks = blocks.union(
            repartition_across_cores(_read_numbered_blocks(splits.filter(is_large)))
        )
    lines = blocks.select(
        "*", F.posexplode(F.split("text", "\n")).alias("offset", "line_text")
    )
    line_no = (F.col("first_line") + F.col("offset")).alias("line_no")
    return ArchiveScan(
        lines.select("archive_path", "member_no", line_no, "member_name", "line_text"),
        corrupt,
    )


def plan_archive_splits(archives: DataFrame, target_bytes: int) -> DataFrame:
    """Divide each archive into splits from ``first_member`` to ``last_member``, using only its central directory.

    A split is ``large`` if its uncompressed size is at least ``target_bytes``. An archive stored as bytes gets a
    single split, since each split would carry a copy of it. An archive with an unreadable central directory also
    gets a single split, leaving the downstream reader to report the error.
    """

    def split_archive(row: dict) -> Iterator[dict]:
        try:
            with _open_archive(row["archive"]) as (_, members):
                sizes = [member.file_size for member in members]
        except CorruptArchiveError:
            sizes = []
        split_start, split_bytes = 1, 0
        for member_no, size in enumerate(sizes, start=1):
            if (
                split_bytes
                and split_bytes + size >= target_bytes
                and isinstance(row["archive"], str)
            ):
                yield {
                    "first_member": split_start,
                    "last_member": member_no - 1,
                    "large": split_bytes >= target_bytes,
                }
                split_start, split_bytes = member_no, 0
            split_bytes += size
        yield {
            "first_member": split_start,
            "last_member": len(sizes),
            "large": split_bytes >= target_bytes,
        }

    return map_files(
        archives, split_archive, ["archive_path", "archive"], _SPLIT_SCHEMA
    )


def _validate_split(run: dict) -> Iterator[dict]:
    try:
        with _open_archive(run["archive"]) as (zip_file, members):
            for member in members[run["first_member"] - 1 : run["last_member"]]:
                with zip_file.open(member) as reader:
                    while reader.read(CHUNK_BYTES):
                        pass
        yield {"error": None}
    except CorruptArchiveError as exc:
        yield {"error": str(exc)}


def _read_numbered_blocks(valid_splits: DataFrame) -> DataFrame:
    def read_split(row: dict) -> Iterator[dict]:
        first_line = 1
        for member_no, member, text in read_blocks(
            row["archive"], False, row["first_member"], row["last_member"]
        ):
            if text:
                position = {
                    "member_no": member_no,
                    "member_name": member.orig_filename,
                    "first_line": first_line,
                }
                yield {**position, "text": text.removesuffix("\n")}
            first_line = first_line + text.count("\n") if text else 1

    splits = repartition_across_cores(
        valid_splits.select("archive_path", "archive", "first_member", "last_member")
    )
    return map_files(splits, read_split, ["archive_path"], _BLOCK_SCHEMA, batch_rows=16)


def log_failures(outcomes: DataFrame) -> None:
    """Log up to ``_MAX_LOGGED_FAILURES`` distinct errors. ``outcomes`` contains the full list."""
    failures = outcomes.filter(F.col("error").isNotNull()).select(
        F.concat_ws(": ", "archive_path", "error")
    )
    messages = failures.distinct().take(_MAX_LOGGED_FAILURES + 1)
    for (message,) in sorted(messages[:_MAX_LOGGED_FAILURES]):
        log.warning(message)
    if len(messages) > _MAX_LOGGED_FAILURES:
        log.warning("%d failures in all; the report lists every one", failures.count())
