"""File I/O inside Spark tasks, for formats that Spark has no reader or writer for.

Spark distributes the rows that describe the files, and each task streams its files in bounded chunks. Writes
are committed by rename, so readers never see a partial file, even if a task is lost, retried or run twice.
"""

from __future__ import annotations

import io
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from functools import reduce
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmlake.session import get_target_parallelism
from firmlake.sources import folders
from firmlake.workspace import materialize_with_count

CHUNK_BYTES = 1 << 20
# Process backlogs in bounded micro-batches, checkpointing after each. The default maxFileAge ignores files
# more than a week older than the newest one, and registry files can arrive later than that.
STREAM_OPTIONS = {"maxBytesPerTrigger": 256 << 30, "maxFileAge": "36500d"}
_ENTRY_SCHEMA = "uri string, is_file boolean, size_bytes bigint, modified timestamp_ltz"


def map_files(
    files_df: DataFrame,
    func: Callable[[dict], Iterable[dict]],
    keep_columns: Sequence[str],
    added_schema: str,
    batch_rows: int = 256,
) -> DataFrame:
    """Flat-map ``func`` over the rows, returning ``keep_columns`` plus the columns in ``added_schema``."""
    schema = StructType(
        [files_df.schema[name] for name in keep_columns]
        + StructType.fromDDL(added_schema).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Results are never buffered across input batches, whose size in bytes is capped by Spark.
        for batch in batches:
            results = (
                {**row, **result} for row in batch.to_pylist() for result in func(row)
            )
            while output_rows := list(islice(results, batch_rows)):
                yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return files_df.mapInArrow(process_batches, schema)


def list_files(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Return the ``uri``, ``size_bytes`` and ``modified`` time of every non-hidden file under ``locations``.

    The traversal is breadth-first, with each level's folders distributed across tasks. Spark's own listing
    skips empty files, but an empty archive is a failure that must be reported.
    """

    def list_children(row: dict) -> Iterator[dict]:
        filesystem, folder = _resolve_filesystem(row["uri"])
        for entry in filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        ):
            if not entry.base_name.startswith((".", "_")):
                metadata = {
                    "is_file": entry.is_file,
                    "size_bytes": entry.size,
                    "modified": entry.mtime,
                }
                yield {"uri": f"{row['uri']}/{entry.base_name}", **metadata}

    uris = F.lit(
        [folders.qualify_path(spark, location) for location in locations]
    ).cast("array<string>")
    pending_df = spark.range(1).select(F.explode(uris).alias("uri"))
    file_dfs = []
    pending_count = max(len(locations), 1)
    while pending_count:
        listing_df = map_files(
            pending_df.repartition(min(pending_count, get_target_parallelism(spark))),
            list_children,
            [],
            _ENTRY_SCHEMA,
        )
        entries_df, pending_count = materialize_with_count(
            listing_df, where=~F.col("is_file")
        )
        file_dfs.append(entries_df.where("is_file").drop("is_file"))
        pending_df = entries_df.where("NOT is_file").select("uri")
    return reduce(DataFrame.unionByName, file_dfs)


def repartition_across_cores(files_df: DataFrame) -> DataFrame:
    """Repartition evenly across all cores. Rows of file paths are too small for Spark to distribute on its own."""
    return files_df.repartition(get_target_parallelism(files_df.sparkSession))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe=':/@')}"
    )


class StorageError(Exception):
    """Raised when a storage read fails. This does not imply a corrupt file, so the task should be retried."""


class StoredFile(io.RawIOBase):
    """A seekable, read-only file object backed by shared storage."""

    def __init__(self, uri: str) -> None:
        filesystem, path = _resolve_filesystem(uri)
        self._file = filesystem.open_input_file(path)
        self._size = self._file.size()
        self._position = 0

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        if position < 0:
            raise OSError("position before the start of the file")
        self._position = min(position, self._size)
        return self._position

    def read(self, size: int = -1) -> bytes:
        remaining = self._size - self._position
        try:
            chunk = self._file.read_at(
                remaining if size < 0 else min(size, remaining), self._position
            )
        except OSError as exc:
            raise StorageError(str(exc)) from exc
        self._position += len(chunk)
        return chunk


def read_file(uri: str) -> Iterator[bytes]:
    """Read a file in bounded chunks. The file is opened eagerly, so a missing file raises before iteration."""
    file = StoredFile(uri)
    return iter(lambda: file.read(CHUNK_BYTES), b"")


def write_file(uri: str, pieces: Iterable[bytes]) -> int:
    """Write a file atomically and return its size. An existing file is replaced only on success."""
    filesystem, path = _resolve_filesystem(uri)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(folder)
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            size = sum(stream.write(chunk) for chunk in pieces)
        filesystem.move(temp_path, path)
    except BaseException:
        with suppress(FileNotFoundError):
            filesystem.delete_file(temp_path)
        raise
    return size
