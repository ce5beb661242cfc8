"""Deliver each requested page as a single CSV file at the path downstream tools expect."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.datasets import SOURCE_ENCODING
from firmlake.functions.paths import is_safe_relative_path
from firmlake.operators.manifest import with_configured_path
from firmlake.operators.skew import lookup
from firmlake.plans.extract import fetch
from firmlake.sources import folders
from firmlake.sources.archives import inspect_archives, log_failures, read_blocks
from firmlake.sources.download import DEFAULT_POLICY, DownloadPolicy, Source
from firmlake.sources.files import (
    repartition_across_cores,
    map_files,
    read_file,
    write_file,
)
from firmlake.workspace import materialize, create_working_folder


def deliver_pages(
    requests: DataFrame,
    source: Source,
    root: str,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Write each requested page to ``<root>/<bucket>/<dated folder>/<dataset><page>.csv`` and return a status report.

    A request's ``outcome`` is ``rejected`` if its path is missing or could escape the root, ``failed`` if the download
    failed, ``corrupt`` if the archive is corrupt, ``replaced`` if a later valid request has the same path, and
    ``landed`` otherwise. The first three include an ``error``; ``landed`` includes the ``size_bytes`` and ``sha256``
    of the file as read back. Each file is replaced atomically.
    """
    spark = requests.sparkSession
    planned = with_configured_path(requests)
    is_safe_path = is_safe_relative_path(F.col("bronze_path"))
    fetched = materialize(
        fetch(
            planned.filter(is_safe_path),
            source,
            create_working_folder(spark, "downloads"),
            policy,
        )
    )
    inspections = inspect_archives(
        repartition_across_cores(fetched.select("archive").dropna().distinct()),
        ["archive"],
    )
    archive_errors = inspections.select(
        "archive", F.concat(F.lit("corrupt archive: "), "error").alias("damage")
    )
    validated = materialize(
        lookup(
            fetched.drop("size_bytes", "sha256"), archive_errors, ["archive"], "left"
        )
    )

    latest_request = F.max(F.struct("request_id", "archive")).alias("latest")
    deduped = (
        validated.filter(F.isnull("error") & F.isnull("damage"))
        .groupBy("bronze_path")
        .agg(latest_request)
    )
    files = _write_pages(
        repartition_across_cores(deduped.select("bronze_path", "latest.*")),
        folders.qualify_path(spark, root),
    )
    outcome = (
        F.when(F.isnotnull("error"), "failed")
        .when(F.isnotnull("damage"), "corrupt")
        .when(F.isnull("sha256"), "replaced")
        .otherwise("landed")
    )
    attempted = validated.join(files, "request_id", "left")
    attempted = attempted.withColumns(
        {"outcome": outcome, "error": F.coalesce("error", "damage")}
    )
    path_error = F.format_string(
        "request %d names no path below the target", "request_id"
    )
    rejected = planned.filter(~is_safe_path).withColumns(
        {"outcome": F.lit("rejected"), "error": path_error}
    )
    report_cols = (
        "request_id",
        "bronze_path",
        "outcome",
        "size_bytes",
        "sha256",
        "archive_path",
        "error",
    )
    report = materialize(
        attempted.unionByName(rejected, allowMissingColumns=True).select(*report_cols)
    )
    log_failures(report)
    return report


def _write_pages(pages: DataFrame, root: str) -> DataFrame:
    def write_page(page: dict) -> Iterator[dict]:
        uri = f"{root}/{page['bronze_path']}"
        digest = hashlib.sha256()
        size = 0
        write_file(uri, _concat_members(page["archive"]))
        for chunk in read_file(uri):
            digest.update(chunk)
            size += len(chunk)
        yield {"size_bytes": size, "sha256": digest.hexdigest()}

    return map_files(
        pages, write_page, ["request_id"], "size_bytes bigint, sha256 string"
    )


def _concat_members(archive: str) -> Iterator[bytes]:
    """Yield the raw bytes of each archive member, inserting a newline between members if one is missing."""
    previous = None
    for block in read_blocks(archive, verbatim=True):
        if block.text:
            if (
                previous
                and previous.member_no != block.member_no
                and not previous.text.endswith("\n")
            ):
                yield b"\n"
            yield block.text.encode(SOURCE_ENCODING)
            previous = block
