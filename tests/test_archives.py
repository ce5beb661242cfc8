import random
import zipfile
from collections import Counter
from datetime import date
from hashlib import sha256

import pytest

from firmlake.cli import main
from firmlake.queries import ingest, ingest_sql, publishing, streams
from firmlake.sources import files
from firmlake.sources.archives import (
    CorruptArchiveError,
    list_archives,
    plan_archive_splits,
    read_blocks,
    scan_archives,
)
from tests import by_hand
from tests.messy import make_corrupt_archives
from tests.support import (
    JAN,
    row_multiset,
    run_duckdb_query,
    write_file,
    read_table_rows,
    build_zip,
)


@pytest.fixture(params=["messy_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def archives(data_dir):
    return read_table_rows(data_dir, "source_archives")


def test_scan_returns_all_lines_of_valid_archives_with_lineage(
    spark, data_dir, archives
):
    expected = Counter(
        (path, member_no, line_no, name, line.decode("latin-1"))
        for path, _, content in archives
        for member_no, (name, text) in enumerate(
            by_hand.read_members(content) or [], start=1
        )
        for line_no, line in enumerate(text.splitlines(), start=1)
    )
    assert row_multiset(ingest.zip_scan(spark, data_dir)) == expected


def test_integrity_audit_covers_every_source_archive(spark, data_dir, archives):
    def compute_audit_metrics(content):
        members = by_hand.read_members(content)
        if members is None:
            return False, None, None, None, None
        unsafe_count = sum(
            name.startswith("/") or "/../" in f"/{name}/" for name, _ in members
        )
        return (
            True,
            len(members),
            sum(len(text) for _, text in members),
            len(by_hand.lines(content)),
            unsafe_count,
        )

    expected = Counter(
        (path, len(content), *compute_audit_metrics(content))
        for path, _, content in archives
    )
    assert row_multiset(ingest.archive_integrity_audit(spark, data_dir)) == expected


def test_extraction_lands_each_downloaded_page_once(spark, data_dir, archives):
    content_by_path = {path: content for path, _, content in archives}
    downloaded_sql = f"""
        SELECT DISTINCT tap_stream_id, run_date, page
        FROM ({ingest_sql.ARCHIVE_FETCH}) JOIN extract_requests USING (request_id) WHERE outcome = 'ok'
    """
    expected = Counter(
        (dataset, run_date, page, line)
        for dataset, run_date, page in (
            row.values()
            for row in run_duckdb_query(data_dir, downloaded_sql).to_pylist()
        )
        for line in by_hand.lines(
            content_by_path[f"{run_date:%Y-%m}/{dataset.title()}{page}.zip"]
        )
    )
    assert row_multiset(ingest.extract_to_bronze(spark, data_dir)) == expected


def test_bronze_landing_preserves_all_lines_of_valid_pages(spark, data_dir, archives):
    pages = by_hand.pages(archives)
    expected = Counter(
        (*page, line) for _, *page, content in pages for line in by_hand.lines(content)
    )
    assert row_multiset(ingest.bronze_land(spark, data_dir)) == expected


def test_stream_records_every_page(spark, data_dir, archives):
    expected = Counter(
        (
            path,
            dataset,
            month,
            by_hand.read_members(content) is not None,
            len(by_hand.lines(content)),
        )
        for path, dataset, month, _, content in by_hand.pages(archives)
    )
    assert row_multiset(streams.stream_archive_landing(spark, data_dir)) == expected


def test_first_monthly_snapshot_end_to_end(spark, data_dir, archives):
    expected = by_hand.expected_month_gold(archives, JAN)
    assert expected
    assert row_multiset(publishing.monthly_snapshot_run(spark, data_dir)) == expected


def test_backfill_equals_union_of_monthly_snapshots(spark, data_dir, archives):
    expected = sum(
        (
            by_hand.expected_month_gold(archives, date(2025, month, 1))
            for month in range(1, 13)
        ),
        Counter(),
    )
    assert row_multiset(publishing.snapshot_backfill(spark, data_dir)) == expected


def test_scan_reports_corrupt_archives_and_raises_in_strict_mode(
    spark, tmp_path, caplog
):
    write_file(
        tmp_path / "a b%20/sound.zip", build_zip({"a": b"one\rtwo\r\n\n\x85three"})
    )
    for number, content in enumerate(make_corrupt_archives()):
        write_file(tmp_path / f"{number}.zip", content)
    scan = scan_archives(list_archives(spark, str(tmp_path)))
    assert row_multiset(scan.lines) == Counter(
        ("a b%20/sound.zip", 1, line_no, "a", text)
        for line_no, text in enumerate(["one", "two", "", "\x85three"], 1)
    )
    assert sorted(row.archive_path for row in scan.corrupt.collect()) == [
        "0.zip",
        "1.zip",
        "2.zip",
        "3.zip",
    ]
    assert all(f"{number}.zip" in caplog.text for number in range(4))
    with pytest.raises(CorruptArchiveError, match="4 corrupt"):
        scan_archives(list_archives(spark, str(tmp_path)), strict=True)


def test_large_archive_is_split_across_partitions_and_preserves_line_numbers(
    spark, tmp_path
):
    text = b"".join(b"%d\r\n" % line_no for line_no in range(1, 400_001))
    assert len(text) > 2 * files.CHUNK_BYTES
    write_file(tmp_path / "large.zip", build_zip({"first": text, "second": text}))
    write_file(tmp_path / "small.zip", build_zip({"only": b"1"}))
    lines = scan_archives(
        list_archives(spark, str(tmp_path)), large_bytes=len(text)
    ).lines
    assert lines.selectExpr(
        "count(*)", "count_if(line_text = string(line_no))"
    ).first() == (800_001, 800_001)
    assert lines.selectExpr("spark_partition_id()").distinct().count() > 3


def test_members_are_grouped_into_size_bounded_splits(spark, tmp_path):
    content = build_zip(
        {
            "a": b"1" * 4,
            "b": b"2" * 6,
            "folder/": b"",
            "c": b"3" * 11,
            "d": b"",
            "e": b"4" * 10,
        }
    )
    write_file(tmp_path / "five.zip", content)
    write_file(tmp_path / "none.zip", build_zip({}))
    splits = plan_archive_splits(list_archives(spark, str(tmp_path)), 11).drop(
        "archive"
    )
    assert row_multiset(splits) == Counter(
        [
            ("five.zip", 1, 2, False),
            ("five.zip", 3, 3, True),
            ("five.zip", 4, 5, False),
            ("none.zip", 1, 0, False),
        ]
    )
    in_memory_df = spark.createDataFrame(
        [("five.zip", content)], "archive_path string, archive binary"
    )
    assert row_multiset(
        plan_archive_splits(in_memory_df, 11).drop("archive")
    ) == Counter([("five.zip", 1, 5, True)])


def test_parallel_scan_rejects_archive_if_any_split_is_corrupt(spark, tmp_path):
    valid_zip = build_zip(
        {f"m{member_no}": b"<%02d>\nend" % member_no for member_no in range(1, 33)},
        zipfile.ZIP_STORED,
    )
    write_file(tmp_path / "sound.zip", valid_zip)
    # Inject synthetic corruption into two members.
    write_file(
        tmp_path / "damaged.zip",
        valid_zip.replace(b"<07>", b"<70>").replace(b"<32>", b"<23>"),
    )
    scan = scan_archives(list_archives(spark, str(tmp_path)), large_bytes=16)
    assert row_multiset(scan.lines) == Counter(
        ("sound.zip", member_no, line_no, f"m{member_no}", text)
        for member_no in range(1, 33)
        for line_no, text in enumerate([f"<{member_no:02d}>", "end"], start=1)
    )
    assert scan.lines.selectExpr("spark_partition_id()").distinct().count() > 3
    ((path, error),) = scan.corrupt.collect()
    assert path == "damaged.zip" and "'m7'" in error
    with pytest.raises(CorruptArchiveError, match="^1 corrupt"):
        scan_archives(list_archives(spark, str(tmp_path)), strict=True, large_bytes=16)


@pytest.mark.parametrize(
    "method",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_single_byte_corruption_returns_original_text_or_raises(tmp_path, method):
    # Inject synthetic corruption at each byte offset in turn.
    text = "1;UM\n2;DOIS\n" * 20
    rng = random.Random(method)
    valid_zip = build_zip({"a.csv": text, "b.csv": text}, method)
    for offset in range(len(valid_zip)):
        corrupt_zip = (
            valid_zip[:offset]
            + bytes([valid_zip[offset] ^ rng.randrange(1, 256)])
            + valid_zip[offset + 1 :]
        )
        write_file(tmp_path / "damaged.zip", corrupt_zip)
        for archive in (corrupt_zip, f"file:{tmp_path}/damaged.zip"):
            try:
                assert (
                    "".join(block.text for block in read_blocks(archive)) == text * 2
                ), offset
            except CorruptArchiveError:
                pass


def test_storage_error_is_not_reported_as_corruption(tmp_path, monkeypatch):
    def raise_storage_error(self, size=-1):
        raise files.StorageError("timed out")

    write_file(tmp_path / "sound.zip", build_zip({"a": b"1"}))
    monkeypatch.setattr(files.StoredFile, "read", raise_storage_error)
    with pytest.raises(files.StorageError):
        list(read_blocks(f"file:{tmp_path}/sound.zip"))


def test_scan_command_records_all_corrupt_archives_and_exits_nonzero(
    spark, tmp_path, capsys
):
    for number in range(1100):
        write_file(tmp_path / f"site/{number % 7}/{number % 3}/{number}.zip", b"")
    write_file(tmp_path / "site/sound.zip", build_zip({"a": b"one"}))
    assert (
        main(["scan", "--source", f"{tmp_path}/site", "--output", f"{tmp_path}/out"])
        == 1
    )
    lines_path = capsys.readouterr().out.strip()
    assert (
        spark.read.parquet(lines_path).count(),
        spark.read.parquet(f"{lines_path}-corrupt").distinct().count(),
    ) == (1, 1100)


def test_each_configured_path_receives_page_from_latest_successful_request(
    spark, data_dir, archives
):
    members_by_path = {
        path: by_hand.read_members(content) for path, _, content in archives
    }
    requests_sql = f"""
        SELECT request_id, bronze_path, archive_path, outcome
        FROM ({ingest_sql.ARCHIVE_MANIFEST}) JOIN ({ingest_sql.ARCHIVE_FETCH}) USING (request_id) ORDER BY 1 DESC
    """
    expected, landed_paths = Counter(), set()
    for request_id, path, archive_path, fetch_outcome in (
        row.values() for row in run_duckdb_query(data_dir, requests_sql).to_pylist()
    ):
        skip_conditions = {
            "rejected": {"", ".", ".."} & set((path or "").split("/")),
            "failed": fetch_outcome != "ok",
            "corrupt": members_by_path.get(archive_path) is None,
            "replaced": path in landed_paths,
        }
        if outcome := next(
            (name for name, applies in skip_conditions.items() if applies), None
        ):
            expected[request_id, path, outcome, None, None] = 1
            continue
        texts = [text for _, text in members_by_path[archive_path] if text]
        file_bytes = b"\n".join(
            [text.removesuffix(b"\n") for text in texts[:-1]] + texts[-1:]
        )
        expected[
            request_id, path, "landed", len(file_bytes), sha256(file_bytes).hexdigest()
        ] = 1
        landed_paths.add(path)
    assert row_multiset(ingest.configured_path_landing(spark, data_dir)) == expected
