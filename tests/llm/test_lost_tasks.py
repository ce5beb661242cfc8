"""Token files are written from inside tasks, so the writer must tolerate mid-task failures.

The task retry limit is fixed at Spark startup, so this test runs in a separate process.
"""

import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor

from pyspark import TaskContext
from tokenizers import Tokenizer

from firmlake.llm import token_files
from firmlake.session import build_session
from tests.llm.support import byte_vocabulary, make_documents_df, prose

TEXTS = [prose(seed, 20) for seed in range(12)]


def _write_with_task_failures(folder):
    original_write_file = token_files.write_file

    def write_file_with_crashes(uri, chunks):
        def yield_chunks_then_crash():
            yield from chunks
            if TaskContext.get().attemptNumber() == 0:
                os._exit(1)

        original_write_file(uri, yield_chunks_then_crash())
        if TaskContext.get().attemptNumber() == 1:
            os._exit(1)

    token_files.write_file = write_file_with_crashes
    spark = build_session(
        settings={"spark.master": "local[2, 3]", "spark.sql.shuffle.partitions": "2"}
    )
    spark.sparkContext.setLogLevel("OFF")
    token_files.write_token_files(
        make_documents_df(spark, TEXTS), folder, byte_vocabulary(), end_id=2
    )
    return [
        row.ids
        for row in token_files.read_token_files(spark, folder)
        .orderBy("start")
        .collect()
    ]


def test_writes_documents_exactly_once_when_tasks_fail_before_and_after_file_commit(
    tmp_path,
):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        stored_ids = pool.submit(
            _write_with_task_failures, f"{tmp_path}/tokens"
        ).result()
    tokenizer = Tokenizer.from_file(byte_vocabulary())
    assert any(tmp_path.glob("tokens/.*.draft"))
    assert stored_ids == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in TEXTS
    ]
