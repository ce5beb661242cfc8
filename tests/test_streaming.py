"""Streaming tests that feed shuffled rows in several batches and restart the query for each batch.

The second run simulates a failure between writing a batch and committing it, so that batch is replayed.
"""

import os
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from firmlake.datasets import COMPANIES, PARTNERS
from firmlake.queries import layers_sql, streams_sql
from firmlake.sources.archives import from_table
from firmlake.sources.bronze import read_lines, stream_lines
from firmlake.sources.snapshots import read_snapshots
from firmlake.sources.tables import LINE_TABLES, TABLES, stream_table
from firmlake.streaming import ingest, monitors, registers
from firmlake.streaming.runner import StreamConfig
from tests import by_hand
from tests.support import (
    FEB,
    MAR,
    make_arrow_table,
    assert_tables_equal,
    row_multiset,
    run_duckdb_query,
    write_file,
    read_table_rows,
    build_zip,
)

NUM_BATCHES = 3
SECONDS_PER_YEAR = 365 * 86_400


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def in_deliveries(tmp_path, inbox, messy_dir):
    def write_parquet_batch(table_name, rows, batch_id):
        (inbox / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
        path = inbox / f"{table_name}.parquet/{batch_id}.parquet"
        pq.write_table(make_arrow_table(TABLES[table_name], rows), path)
        # Give later batches older modification times to simulate late-arriving copies of old files.
        os.utime(path, (0, path.stat().st_mtime - batch_id * SECONDS_PER_YEAR))

    def run_batches(start_query, table_names, write_batch=write_parquet_batch):
        for batch_id in range(NUM_BATCHES):
            for table_name in table_names:
                rows = read_table_rows(messy_dir, table_name)
                random.Random(table_name).shuffle(rows)
                write_batch(table_name, rows[batch_id::NUM_BATCHES], batch_id)
            start_query(StreamConfig(str(tmp_path / "progress"))).awaitTermination()
            if batch_id == 1:
                for commit_file in ("1", ".1.crc", "1.crc"):
                    (tmp_path / "progress/commits" / commit_file).unlink(
                        missing_ok=commit_file != "1"
                    )

    return run_batches


def test_archives_are_ingested_exactly_once(
    spark, tmp_path, inbox, messy_dir, in_deliveries
):
    table = ingest.landing_outcomes_table(spark, f"{tmp_path}/outcomes")

    def start_query(config):
        archives_df = from_table(stream_table(spark, str(inbox), "source_archives"))
        return ingest.stream_to_bronze(archives_df, f"{tmp_path}/bronze", table, config)

    in_deliveries(start_query, ["source_archives"])
    pages = list(by_hand.pages(read_table_rows(messy_dir, "source_archives")))
    outcomes_df = table.read().select("archive_path", F.isnotnull("error"))
    assert row_multiset(outcomes_df) == Counter(
        (path, by_hand.read_members(content) is None) for path, *_, content in pages
    )
    assert row_multiset(read_lines(spark, f"{tmp_path}/bronze/socios")) == Counter(
        (month, page, line)
        for _, dataset, month, page, content in pages
        for line in by_hand.lines(content)
        if dataset == "socios"
    )


def test_watch_folder_avoids_loading_whole_archives_and_detects_empty_files(
    spark, tmp_path, inbox
):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.binaryFile.maxLength", "1")
    write_file(inbox / "the site/2025-01/Socios1.zip", build_zip({"a": b"1;2;ANA"}))
    table = ingest.landing_outcomes_table(session, f"{tmp_path}/outcomes")
    config = StreamConfig(f"{tmp_path}/progress")
    for empty_page in (2, 3):
        write_file(inbox / f"the site/2025-01/Socios{empty_page}.zip", b"")
        ingest.watch_folder(
            f"{inbox}/the site", f"{tmp_path}/bronze", table, config
        ).awaitTermination()
    assert read_lines(spark, f"{tmp_path}/bronze/socios").first().line_text == "1;2;ANA"
    outcomes_df = table.read().select(
        "page", F.col("error").startswith("corrupt archive")
    )
    assert row_multiset(outcomes_df) == Counter([("1", None), ("2", True), ("3", True)])


@pytest.mark.parametrize(
    ("dataset", "distinct", "statement"),
    [
        (COMPANIES, False, layers_sql.COMPANIES_SILVER),
        (PARTNERS, True, streams_sql.STREAM_PARTNERS_DISTINCT),
    ],
    ids=["companies", "distinct partners"],
)
def test_stream_to_silver_matches_reference_sql(
    spark, tmp_path, inbox, messy_dir, in_deliveries, dataset, distinct, statement
):
    def write_csv_batch(table_name, rows, batch_id):
        content_by_snapshot = defaultdict(bytes)
        for snapshot, *_, line in rows:
            content_by_snapshot[snapshot] += b"\n" + line
        for snapshot, content in content_by_snapshot.items():
            write_file(
                inbox / f"snapshot_date={snapshot}/{dataset.name}{batch_id}.csv",
                content,
            )

    def start_query(config):
        return ingest.stream_to_silver(
            stream_lines(spark, str(inbox)),
            dataset,
            f"{tmp_path}/silver",
            config,
            distinct,
        )

    in_deliveries(start_query, [LINE_TABLES[dataset.name]], write_csv_batch)
    silver_df = read_snapshots(spark, f"{tmp_path}/silver", dataset.silver_columns)
    assert_tables_equal(silver_df.toArrow(), run_duckdb_query(messy_dir, statement))


def test_deduplication_is_stateless_prunes_partitions_and_recovers_from_partial_write(
    spark, tmp_path, inbox
):
    def ingest_batch(file_stem, content_by_month):
        for month, content in content_by_month.items():
            write_file(
                inbox / f"snapshot_date=2025-{month}-01/{file_stem}.csv", content
            )
        lines_df = stream_lines(spark, str(inbox))
        config = StreamConfig(f"{tmp_path}/progress")
        ingest.stream_to_silver(
            lines_df, PARTNERS, str(silver_dir), config, distinct=True
        ).awaitTermination()

    silver_dir = tmp_path / "silver"
    # This deliberately corrupt file makes any read of the January partition fail.
    write_file(silver_dir / "snapshot_date=2025-01-01/damaged.parquet", b"not Parquet")
    ingest_batch("socios1", {"02": b"1;;ANA\n1;;ANA"})
    ingest_batch("socios2", {"02": b'"1";;"ANA"\n2;;BIA', "03": b"1;;ANA"})
    for path in (
        *silver_dir.glob("snapshot_date=2025-03-01/*"),
        *tmp_path.glob("progress/commits/*1*"),
    ):
        path.unlink()
    ingest_batch("socios3", {"02": b" \n"})
    silver_df = read_snapshots(
        spark, str(silver_dir), PARTNERS.silver_columns, [FEB, MAR]
    )
    assert row_multiset(silver_df.select("snapshot_date", "nome_socio")) == Counter(
        [(FEB, "ANA"), (FEB, "BIA"), (MAR, "ANA")]
    )
    assert not any(tmp_path.glob("progress/state/*"))


def test_deduplication_rejects_output_path_with_file_sink_metadata(
    spark, tmp_path, inbox
):
    inbox.mkdir()
    (tmp_path / "silver/_spark_metadata").mkdir(parents=True)
    lines_df = stream_lines(spark, str(inbox))
    config = StreamConfig(f"{tmp_path}/progress")
    with pytest.raises(ValueError, match="hide"):
        ingest.stream_to_silver(
            lines_df, PARTNERS, f"{tmp_path}/silver", config, distinct=True
        )


def test_running_stream_detects_new_files_in_initially_empty_directory(
    spark, tmp_path, inbox
):
    inbox.mkdir()
    config = StreamConfig(f"{tmp_path}/progress", every="100 milliseconds")
    query = ingest.stream_to_silver(
        stream_lines(spark, str(inbox)), PARTNERS, f"{tmp_path}/silver", config
    )
    try:
        query.processAllAvailable()
        write_file(inbox / "snapshot_date=2025-02-01/.draft", b"1;2;ANA")
        (inbox / "snapshot_date=2025-02-01/.draft").rename(
            inbox / "snapshot_date=2025-02-01/socios1.csv"
        )
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    (row,) = spark.read.parquet(f"{tmp_path}/silver").collect()
    assert (row.nome_socio, str(row.snapshot_date)) == ("ANA", "2025-02-01")


def test_profiles_from_two_streams_match_reference_sql(
    spark, tmp_path, inbox, messy_dir, in_deliveries
):
    table = registers.live_profiles(spark, f"{tmp_path}/gold")
    table_names = ["companies", "partners"]

    def start_query(config):
        return registers.maintain_profiles(
            *(stream_table(spark, str(inbox), name) for name in table_names),
            table,
            config,
        )

    in_deliveries(start_query, table_names)
    assert_tables_equal(
        registers.read_live_gold(table).toArrow(),
        run_duckdb_query(messy_dir, layers_sql.COMPANY_PROFILE),
    )
    assert any(
        tmp_path.glob("progress/state/**/*.changelog")
    ), "state should be kept in RocksDB"
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_partner_register_matches_reference_sql(
    spark, tmp_path, inbox, messy_dir, in_deliveries
):
    table = registers.partner_register(spark, f"{tmp_path}/register")

    def start_query(config):
        return registers.maintain_register(
            stream_table(spark, str(inbox), "partners"), table, config
        )

    in_deliveries(start_query, ["partners"])
    assert_tables_equal(
        table.read().toArrow(),
        run_duckdb_query(messy_dir, streams_sql.STREAM_PARTNER_REGISTER),
    )


def test_file_split_across_batches_is_counted_once(
    spark, tmp_path, inbox, messy_dir, in_deliveries
):
    table = monitors.hourly_landings(spark, f"{tmp_path}/hours")

    def start_query(config):
        companies_df, partners_df = (
            stream_table(spark, str(inbox), name).withColumn("dataset", F.lit(dataset))
            for dataset, name in LINE_TABLES.items()
        )
        return monitors.monitor_landings(companies_df.union(partners_df), table, config)

    in_deliveries(start_query, LINE_TABLES.values())
    assert_tables_equal(
        table.read().toArrow(),
        run_duckdb_query(messy_dir, streams_sql.STREAM_LANDING_MONITOR),
    )


def test_pending_requests_are_updated_when_archive_arrives(
    spark, tmp_path, inbox, messy_dir, in_deliveries
):
    table = monitors.request_states_table(spark, f"{tmp_path}/requests")
    table_names = ["extract_requests", "source_archives"]
    salt_counts = iter([5, 64, None])

    def start_query(config):
        input_streams = (stream_table(spark, str(inbox), name) for name in table_names)
        return monitors.track_fulfilment(
            *input_streams, table, config, next(salt_counts)
        )

    in_deliveries(start_query, table_names)
    assert_tables_equal(
        table.read().toArrow(),
        run_duckdb_query(messy_dir, streams_sql.STREAM_REQUEST_FULFILMENT),
    )
