"""Download archives to shared storage from Spark tasks, with retries."""

from __future__ import annotations

import hashlib
import time
from collections.abc import Iterator
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from typing import Protocol
from urllib import request as urllib_request
from urllib.error import HTTPError

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.sources import folders
from firmlake.sources.files import CHUNK_BYTES, map_files, read_file, write_file
from firmlake.workspace import materialize

_OUTCOME_SCHEMA = (
    "attempts int, final_status int, size_bytes bigint, sha256 string, archive string"
)


@dataclass(frozen=True)
class DownloadPolicy:
    """Timeout, retry and concurrency settings for downloads. Connection errors are always retried.

    ``connections`` limits the number of concurrent downloads; the default is one per core.
    """

    timeout_seconds: float = 240
    retries: int = 3
    backoff_factor: float = 2
    retried_statuses: tuple[int, ...] = (500, 502, 504)
    connections: int | None = None

    def seconds_before(self, attempt: int) -> float:
        """Return the exponential backoff delay before an attempt. The first retry is immediate."""
        return self.backoff_factor * 2 ** (attempt - 2) if attempt > 2 else 0


DEFAULT_POLICY = DownloadPolicy()


class DownloadError(Exception):
    """Raised when an attempt does not fetch the whole file. ``status`` is ``None`` for connection errors."""

    def __init__(self, status: int | None) -> None:
        super().__init__(status)
        self.status = status


class Source(Protocol):
    def get(self, request: dict, attempt: int, timeout: float) -> Iterator[bytes]:
        """Stream the file at ``request["archive_path"]`` or raise :class:`DownloadError`."""


@dataclass(frozen=True)
class WebSource:
    """Fetch archives from the registry's download site."""

    base_url: str

    def get(self, request: dict, attempt: int, timeout: float) -> Iterator[bytes]:
        url = f"{self.base_url.rstrip('/')}/{request['archive_path']}"
        try:
            with urllib_request.urlopen(url, timeout=timeout) as response:
                if response.status != HTTPStatus.OK:
                    raise DownloadError(response.status)
                while chunk := response.read(CHUNK_BYTES):
                    yield chunk
                if response.length:
                    raise ConnectionError(
                        f"closed {response.length} bytes before the announced end"
                    )
        except HTTPError as exc:
            raise DownloadError(exc.code) from exc
        except (OSError, HTTPException) as exc:
            raise DownloadError(None) from exc


@dataclass(frozen=True)
class MirrorSource:
    """Read archives from a folder that mirrors the download site.

    A request may include ``faults``, the recorded responses of failed attempts.
    These are replayed to simulate how a download policy would have handled them.
    """

    folder: str

    def get(self, request: dict, attempt: int, timeout: float) -> Iterator[bytes]:
        for fault in request.get("faults") or ():
            if fault["attempt_no"] == attempt and fault["http_status"] != HTTPStatus.OK:
                raise DownloadError(fault["http_status"])
        try:
            chunks = read_file(f"{self.folder}/{request['archive_path']}")
        except FileNotFoundError as exc:
            raise DownloadError(HTTPStatus.NOT_FOUND.value) from exc
        yield from chunks


def is_http_url(location: str) -> bool:
    return location.startswith(("http://", "https://"))


def create_source(spark: SparkSession, location: str) -> Source:
    return (
        WebSource(location)
        if is_http_url(location)
        else MirrorSource(folders.qualify_path(spark, location))
    )


def download(
    requests: DataFrame,
    source: Source,
    target: str,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Download each row's ``archive_path`` to the same relative path under ``target``.

    Adds ``attempts`` and ``final_status``. Successful downloads also get ``size_bytes``, ``sha256`` and
    ``archive`` (the file URI); failed downloads get ``error``. The result is materialized, so later actions
    do not repeat the downloads.
    """
    spark = requests.sparkSession
    root = folders.qualify_path(spark, target)

    def fetch_with_retries(request: dict) -> Iterator[dict]:
        for attempt in range(1, policy.retries + 2):
            time.sleep(policy.seconds_before(attempt))
            chunks = source.get(request, attempt, policy.timeout_seconds)
            outcome = _save_download(chunks, f"{root}/{request['archive_path']}")
            if outcome["final_status"] not in (None, *policy.retried_statuses):
                break
        yield {"attempts": attempt, **outcome}

    connections = policy.connections or spark.sparkContext.defaultParallelism
    outcomes_df = map_files(
        requests.repartition(connections),
        fetch_with_retries,
        requests.columns,
        _OUTCOME_SCHEMA,
    )
    reason = F.coalesce(
        F.concat(F.lit("status "), F.col("final_status").cast("string")),
        F.lit("no connection"),
    )
    error = F.when(
        F.col("archive").isNull(), F.concat(F.lit("download failed: "), reason)
    )
    return materialize(outcomes_df.withColumn("error", error))


def _save_download(chunks: Iterator[bytes], uri: str) -> dict:
    digest = hashlib.sha256()

    def hash_chunks() -> Iterator[bytes]:
        for chunk in chunks:
            digest.update(chunk)
            yield chunk

    try:
        size = write_file(uri, hash_chunks())
    except DownloadError as exc:
        return {"final_status": exc.status}
    return {
        "final_status": HTTPStatus.OK.value,
        "size_bytes": size,
        "sha256": digest.hexdigest(),
        "archive": uri,
    }
