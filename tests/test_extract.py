"""Test downloads and bronze landing. The URL is fake and HTTP responses are mocked; no network calls are made."""

import io
from collections import Counter
from http.client import HTTPResponse
from types import SimpleNamespace
from urllib.error import HTTPError, URLError

import pytest

from firmlake.plans.delivery import deliver_pages
from firmlake.plans.extract import extract
from firmlake.sources import download as downloading
from firmlake.sources.bronze import read_lines, read_numbered_lines
from firmlake.sources.download import (
    DownloadPolicy,
    MirrorSource,
    DownloadError,
    WebSource,
    download,
)
from tests.messy import make_corrupt_archives
from tests.support import (
    FEB,
    JAN,
    row_multiset,
    get_file_mtimes,
    make_df,
    write_file,
    build_zip,
)


def _make_response(raw):
    response = HTTPResponse(SimpleNamespace(makefile=lambda mode: io.BytesIO(raw)))
    response.begin()
    return response


def _download_with_mock_response(monkeypatch, response_or_error):
    def mock_urlopen(url, timeout):
        assert (url, timeout) == (
            "https://registry.invalid/files/2025-01/Socios1.zip",
            240,
        )
        if isinstance(response_or_error, Exception):
            raise response_or_error
        return _make_response(response_or_error)

    monkeypatch.setattr(downloading.urllib_request, "urlopen", mock_urlopen)
    source = WebSource("https://registry.invalid/files/")
    return b"".join(
        source.get(
            {"archive_path": "2025-01/Socios1.zip"}, 1, DownloadPolicy().timeout_seconds
        )
    )


def test_web_source_streams_response_body(monkeypatch):
    assert (
        _download_with_mock_response(
            monkeypatch, b"HTTP/1.1 200 OK\r\nContent-Length: 3\r\n\r\nZIP"
        )
        == b"ZIP"
    )


@pytest.mark.parametrize(
    ("answer", "status"),
    [
        (HTTPError("", 503, "busy", {}, None), 503),
        (b"HTTP/1.1 206 Partial Content\r\nContent-Length: 1\r\n\r\nZ", 206),
        (b"HTTP/1.1 200 OK\r\nContent-Length: 30\r\n\r\nZIP", None),
        (b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n9\r\nZIP", None),
        (URLError("no route"), None),
        (TimeoutError(), None),
    ],
)
def test_web_source_requires_complete_200_response(monkeypatch, answer, status):
    with pytest.raises(DownloadError) as exc_info:
        _download_with_mock_response(monkeypatch, answer)
    assert exc_info.value.status == status


def test_backoff_is_exponential_after_immediate_first_retry():
    assert [DownloadPolicy().seconds_before(attempt) for attempt in (1, 2, 3, 4)] == [
        0,
        0,
        4,
        8,
    ]


def test_interrupted_download_leaves_no_partial_file(spark, tmp_path):
    class FlakySource:
        def get(self, request, attempt, timeout):
            yield b"first half, "
            if attempt <= request["breaks"]:
                raise DownloadError(None)
            yield b"second half"

    requests = make_df(
        spark,
        {"archive_path": "string", "breaks": "int"},
        [("recovers.zip", 3), ("lost.zip", 4)],
    )
    outcomes = download(
        requests, FlakySource(), str(tmp_path), DownloadPolicy(backoff_factor=0)
    )
    assert row_multiset(
        outcomes.select("archive_path", "attempts", "size_bytes", "error")
    ) == Counter(
        [
            ("recovers.zip", 4, 23, None),
            ("lost.zip", 4, None, "download failed: no connection"),
        ]
    )
    downloaded_files = {
        path.name: path.read_bytes() for path in get_file_mtimes(tmp_path)
    }
    assert downloaded_files == {"recovers.zip": b"first half, second half"}


def test_unknown_dataset_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown dataset 'Socios'"):
        extract(spark, "Socios", JAN, [1], str(tmp_path / "bronze"), str(tmp_path))


def test_extract_reports_failures_prevents_path_traversal_and_overwrites_on_rerun(
    spark, tmp_path, caplog
):
    source_dir = tmp_path / "site"
    bronze_dir = tmp_path / "lake" / "bronze"

    def run_extract(pages):
        report = extract(spark, "socios", JAN, pages, str(bronze_dir), str(source_dir))
        lines = read_lines(spark, f"{bronze_dir}/socios").select("page", "line_text")
        return {row.page: row.error for row in report.collect()}, row_multiset(lines)

    write_file(
        source_dir / "2025-01/Socios1.zip",
        build_zip({"../../../up.csv": b"a\n", f"{tmp_path}/root.csv": b"b"}),
    )
    write_file(source_dir / "2025-01/Socios2.zip", build_zip({"x": b"c"}))
    write_file(source_dir / "2025-01/Socios3.zip", make_corrupt_archives()[-1])
    errors, lines = run_extract([1, 1, 2, 3, 4])
    assert lines == Counter([("1", "a"), ("1", "b"), ("2", "c")])
    assert (errors[1], errors[2], errors[4]) == (
        None,
        None,
        "download failed: status 404",
    )
    assert errors[3].startswith("corrupt archive")
    assert "Socios3.zip" in caplog.text and "Socios4.zip" in caplog.text
    assert all(
        path.is_relative_to(source_dir) or path.is_relative_to(bronze_dir)
        for path in get_file_mtimes(tmp_path)
    )
    assert sorted(path.name for path in get_file_mtimes(bronze_dir / "socios")) == [
        "socios1.csv",
        "socios2.csv",
    ]

    write_file(source_dir / "2025-01/Socios1.zip", build_zip({}))
    assert run_extract([1]) == ({1: None}, Counter([("2", "c")]))

    write_file(source_dir / "2025-01/Socios2.zip", make_corrupt_archives()[-1])
    errors, lines = run_extract([2])
    assert errors[2].startswith("corrupt archive") and lines == Counter([("2", "c")])


def test_delivery_preserves_bytes_prevents_path_traversal_and_fully_overwrites_files(
    spark, tmp_path
):
    source_dir = tmp_path / "site"
    root = tmp_path / "deep/root"
    page_targets = [
        (1, "b", "STARTDATE/a b%2F"),
        (2, "b", ""),
        (1, "b", "../.."),
        (1, "", "x"),
        (1, "b", None),
    ]
    requests = make_df(
        spark,
        "extract_requests",
        [(n, JAN, "socios", *target) for n, target in enumerate(page_targets)],
    )

    def run_delivery():
        report = deliver_pages(
            requests, MirrorSource(f"file:{source_dir}"), str(root)
        ).orderBy("request_id")
        files = {
            str(path.relative_to(root)): path.read_bytes()
            for path in get_file_mtimes(tmp_path / "deep")
        }
        return [row.outcome for row in report.collect()], files

    write_file(
        source_dir / "2025-01/Socios1.zip",
        build_zip({"../a": b"1\r\n\xe7\r", "b": b"", "c": b"2\n", "d": b"3"}),
    )
    write_file(
        source_dir / "2025-01/Socios2.zip", build_zip({"a": b"a long first edition"})
    )
    initial_files = {
        "b/2025-01-01/a b%2F/socios1.csv": b"1\r\n\xe7\r\n2\n3",
        "b/socios2.csv": b"a long first edition",
    }
    assert run_delivery() == (["landed", "landed", *["rejected"] * 3], initial_files)
    write_file(source_dir / "2025-01/Socios1.zip", make_corrupt_archives()[-1])
    write_file(source_dir / "2025-01/Socios2.zip", build_zip({}))
    assert run_delivery() == (
        ["corrupt", "landed", *["rejected"] * 3],
        initial_files | {"b/socios2.csv": b""},
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    pages = [(JAN, 1), (JAN, 12), (FEB, 1)]
    for snapshot, page in pages:
        text = b"".join(b"%d;\xe7\n" % line_no for line_no in range(1, 501))
        write_file(tmp_path / f"snapshot_date={snapshot}/socios{page}.csv", text)
    lines = read_numbered_lines(session, str(tmp_path)).drop("landed_at")
    assert row_multiset(lines) == Counter(
        (*page, line_no, b"%d;\xe7" % line_no)
        for page in pages
        for line_no in range(1, 501)
    )
