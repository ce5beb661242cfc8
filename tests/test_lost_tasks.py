"""Download and extraction write files from inside tasks, so they must tolerate mid-write task failures.

Task retries are configured at Spark startup, so this test runs in a separate process.
"""

import multiprocessing
import os
from collections import Counter
from concurrent.futures import ProcessPoolExecutor

from pyspark import TaskContext

from firmlake.operators.manifest import build_requests
from firmlake.plans.extract import extract_requested
from firmlake.session import build_session
from firmlake.sources import bronze
from firmlake.sources.download import MirrorSource
from tests.support import JAN, row_multiset, write_file, build_zip

PAGES = range(1, 13)


def _extract_with_task_failures(folder):
    def crash_on_first_attempt(chunks):
        yield from chunks
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)

    class CrashingSource(MirrorSource):
        def get(self, request, attempt, timeout):
            return crash_on_first_attempt(super().get(request, attempt, timeout))

    original_iter_content = bronze._iter_file_content
    bronze._iter_file_content = lambda archive: crash_on_first_attempt(
        original_iter_content(archive)
    )
    spark = build_session(
        settings={"spark.master": "local[2, 3]", "spark.sql.shuffle.partitions": "2"}
    )
    spark.sparkContext.setLogLevel("OFF")
    requests = build_requests(spark, ["socios"], [JAN], PAGES)
    report = extract_requested(
        requests, CrashingSource(f"file:{folder}/site"), f"{folder}/bronze"
    )
    return row_multiset(report.select("page", "error")), row_multiset(
        bronze.read_lines(spark, f"{folder}/bronze/socios")
    )


def test_each_page_is_ingested_exactly_once_despite_mid_write_task_failures(tmp_path):
    for page in PAGES:
        write_file(
            tmp_path / f"site/2025-01/Socios{page}.zip",
            build_zip({"a": b"one\n", "b": b"two\n"}),
        )
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        report, lines = pool.submit(_extract_with_task_failures, tmp_path).result()
    assert any(tmp_path.glob("bronze/archives/*/.*.draft")) and any(
        tmp_path.glob("bronze/socios/*/.*.draft")
    )
    assert report == Counter((page, None) for page in PAGES)
    assert lines == Counter(
        (JAN, str(page), text) for page in PAGES for text in ("one", "two")
    )
