import json
import uuid
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from firmlake.cli import main
from firmlake.config import LakeConfig
from firmlake.plans import layers, monthly
from firmlake.plans.publish import export_query
from firmlake.queries import layers_sql, publishing
from firmlake.sources.catalog import register_profile_table
from firmlake.sources.download import MirrorSource
from firmlake.sources.exports import export_csv
from firmlake.sources.snapshots import list_finished_snapshots
from firmlake.sources.tables import LINE_TABLES, stream_table
from firmlake.streaming import monitors, registers
from firmlake.streaming.runner import StreamConfig
from tests.messy import make_corrupt_archives
from tests.support import (
    APR,
    FEB,
    JAN,
    MAR,
    row_multiset,
    run_duckdb_query,
    get_file_mtimes,
    make_df,
    write_file,
    build_zip,
)


def _publish_source_archives(root, month):
    write_file(
        root / f"site/{month:%Y-%m}/Empresas1.zip",
        build_zip({"e": b"00000001;UMA;2062;49;1,00;03"}),
    )
    write_file(
        root / f"site/{month:%Y-%m}/Socios1.zip",
        build_zip({"s": b"00000001;2;ANA;D1;49"}),
    )
    write_file(
        root / f"site/{month:%Y-%m}/Socios2.zip",
        build_zip({"s": b"00000001;2;BIA;D2;23"}),
    )


def _expected_rows(*months):
    return Counter((month, "00000001", 2, True, True) for month in months)


def _read_published_rows(spark, report):
    return Counter(
        (snapshot, *profile)
        for *profile, snapshot in spark.table(report.table).collect()
    )


def _get_partition_mtimes(root, snapshot):
    return {
        path: mtime
        for path, mtime in get_file_mtimes(root).items()
        if f"={snapshot}" in str(path)
    }


@pytest.fixture
def lake(tmp_path):
    return LakeConfig.under(
        f"{tmp_path}/the lake",
        source=f"{tmp_path}/site",
        database=f"db_{uuid.uuid4().hex}",
    )


def test_manual_run_publishes_monthly_archives_under_run_date(spark, tmp_path, lake):
    _publish_source_archives(tmp_path, JAN)
    _publish_source_archives(tmp_path, FEB)
    report = monthly.run_month(spark, lake, date(2025, 1, 17))
    assert (report.published, report.failed) == ([date(2025, 1, 17)], {})
    assert _read_published_rows(spark, report) == _expected_rows(date(2025, 1, 17))
    assert row_multiset(report.preview.read(spark)) == Counter(
        [("00000001", 2, True, True)]
    )


def test_rerun_drops_removed_pages_and_leaves_other_partitions_unchanged(
    spark, tmp_path, lake
):
    _publish_source_archives(tmp_path, JAN)
    _publish_source_archives(tmp_path, FEB)
    monthly.backfill(spark, lake, JAN, FEB)
    january_mtimes = _get_partition_mtimes(tmp_path, JAN)
    (tmp_path / "site/2025-02/Socios2.zip").unlink()
    report = monthly.run_month(spark, lake, FEB)
    assert _read_published_rows(spark, report) == _expected_rows(JAN) + Counter(
        [(FEB, "00000001", 1, False, False)]
    )
    assert _get_partition_mtimes(tmp_path, JAN) == january_mtimes


def test_failed_months_are_reported_and_retried_by_next_backfill(spark, tmp_path, lake):
    for month in (JAN, FEB, MAR, APR):
        _publish_source_archives(tmp_path, month)
    write_file(tmp_path / "site/2025-02/Socios2.zip", make_corrupt_archives()[0])
    (tmp_path / "site/2025-03/Empresas1.zip").unlink()
    report = monthly.backfill(spark, lake, JAN, APR)
    assert report.failed[MAR] == "no archive of empresas"
    assert "2025-02/Socios2.zip: corrupt archive" in report.failed[FEB]
    assert _read_published_rows(spark, report) == _expected_rows(JAN, APR)

    january_mtimes = _get_partition_mtimes(tmp_path, JAN)
    _publish_source_archives(tmp_path, FEB)
    _publish_source_archives(tmp_path, MAR)
    assert monthly.backfill(spark, lake, JAN, APR).published == [FEB, MAR]
    assert _get_partition_mtimes(tmp_path, JAN) == january_mtimes

    all_mtimes = get_file_mtimes(tmp_path)
    assert _read_published_rows(
        spark, monthly.backfill(spark, lake, JAN, APR)
    ) == _expected_rows(JAN, FEB, MAR, APR)
    assert get_file_mtimes(tmp_path) == all_mtimes


def test_failed_rerun_preserves_published_month(spark, tmp_path, lake):
    _publish_source_archives(tmp_path, JAN)
    monthly.run_month(spark, lake, JAN)
    gold_mtimes = get_file_mtimes(lake.gold)
    write_file(
        tmp_path / "site/2025-01/Socios1.zip",
        build_zip({"s": b"00000001;2;CRIS;D3;49\n00000001;2;DORA;D4;49"}),
    )
    write_file(tmp_path / "site/2025-01/Socios2.zip", make_corrupt_archives()[-1])
    report = monthly.run_month(spark, lake, JAN)
    assert list(report.failed) == [JAN]
    assert monthly.reload_late_months(spark, lake) == ()
    assert (
        _read_published_rows(spark, report) == _expected_rows(JAN)
        and get_file_mtimes(lake.gold) == gold_mtimes
    )


def test_silver_build_rejects_incomplete_bronze_from_failed_rerun(
    spark, tmp_path, lake, capsys
):
    _publish_source_archives(tmp_path, JAN)
    monthly.run_month(spark, lake, JAN)
    silver_mtimes = get_file_mtimes(lake.silver)
    write_file(
        tmp_path / "site/2025-01/Socios1.zip",
        build_zip({"s": b"00000001;2;CRIS;D3;49"}),
    )
    write_file(tmp_path / "site/2025-01/Socios2.zip", make_corrupt_archives()[-1])
    monthly.run_month(spark, lake, JAN)
    command = ["silver", "socios", "--target", f"{lake.silver}/socios", "--source"]
    assert main([*command, f"{lake.bronze}/socios/"]) == 1
    assert (
        main(
            [
                *command,
                f"{lake.bronze}/socios/snapshot_date={JAN}",
                "--snapshots",
                str(JAN),
            ]
        )
        == 1
    )
    assert (
        capsys.readouterr().err.count(f"the last landing of {JAN} did not complete")
        == 2
    )
    assert get_file_mtimes(lake.silver) == silver_mtimes

    write_file(
        tmp_path / "site/2025-01/Socios2.zip",
        build_zip({"s": b"00000001;2;DORA;D4;49"}),
    )
    monthly.run_month(spark, lake, JAN)
    assert main([*command, f"{lake.bronze}/socios"]) == 0
    assert row_multiset(
        spark.read.parquet(f"{lake.silver}/socios").select("documento_socio")
    ) == Counter([("D3",), ("D4",)])


def test_published_table_excludes_incomplete_partitions(spark, tmp_path, lake):
    _publish_source_archives(tmp_path, JAN)
    _publish_source_archives(tmp_path, FEB)
    report = monthly.backfill(spark, lake, JAN, FEB)
    # Simulate an interrupted rerun for February and an interrupted first run for March.
    (tmp_path / f"the lake/gold/snapshot_date={FEB}/_FINISHED").unlink()
    write_file(tmp_path / f"the lake/gold/snapshot_date={MAR}/part-0.parquet", b"PAR1")
    gold_mtimes = get_file_mtimes(lake.gold)
    assert main(["publish", "--gold", lake.gold, "--database", lake.database]) == 0
    assert (
        _read_published_rows(spark, report) == _expected_rows(JAN)
        and get_file_mtimes(lake.gold) == gold_mtimes
    )


def test_streams_process_new_months_incrementally(spark, tmp_path, lake):
    root = f"{tmp_path}/the lake"
    names = ("live", "register", "hours")
    factories = (
        registers.live_profiles,
        registers.partner_register,
        monitors.hourly_landings,
    )
    profile_table, register_table, hourly_table = (
        factory(spark, f"{tmp_path}/{name}") for factory, name in zip(factories, names)
    )
    stream_configs = [StreamConfig(f"{tmp_path}/progress/{name}") for name in names]
    for month in (JAN, FEB):
        _publish_source_archives(tmp_path, month)
        monthly.backfill(spark, replace(lake, exact_capital=True), JAN, month)
        companies, partners = (
            stream_table(spark, root, name) for name in ("companies", "partners")
        )
        line_streams = [
            stream_table(spark, root, name).withColumn("dataset", F.lit(dataset))
            for dataset, name in LINE_TABLES.items()
        ]
        for query in (
            registers.maintain_profiles(
                companies, partners, profile_table, stream_configs[0]
            ),
            registers.maintain_register(partners, register_table, stream_configs[1]),
            monitors.monitor_landings(
                line_streams[0].union(line_streams[1]), hourly_table, stream_configs[2]
            ),
        ):
            query.awaitTermination()
    assert row_multiset(registers.read_live_gold(profile_table)) == _expected_rows(
        JAN, FEB
    )
    assert row_multiset(register_table.read()) == Counter(
        [("00000001", "D1", JAN, FEB, "49"), ("00000001", "D2", JAN, FEB, "23")]
    )
    totals = (
        hourly_table.read()
        .groupBy("dataset")
        .sum("file_count", "line_count", "byte_count")
    )
    assert row_multiset(totals) == Counter(
        [("empresas", 2, 2, 56), ("socios", 4, 4, 80)]
    )


def test_backfill_resumes_after_interrupted_write(spark, tmp_path, lake, monkeypatch):
    original_build_gold = layers.build_gold

    def interrupt_february_write(
        session, companies, partners, target, snapshots, rules
    ):
        if FEB in snapshots:
            # Simulate a truncated Parquet file left by an interrupted job.
            write_file(
                tmp_path / f"the lake/gold/snapshot_date={FEB}/part-0.parquet", b"PAR1"
            )
            raise InterruptedError
        original_build_gold(session, companies, partners, target, snapshots, rules)

    for month in (JAN, FEB, MAR):
        _publish_source_archives(tmp_path, month)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(layers, "build_gold", interrupt_february_write)
        monthly.backfill(spark, lake, JAN, MAR, months_at_once=1)
    assert _read_published_rows(
        spark, monthly.backfill(spark, lake, JAN, JAN)
    ) == _expected_rows(JAN)
    report = monthly.backfill(spark, lake, JAN, MAR)
    assert report.published == [FEB, MAR]
    assert _read_published_rows(spark, report) == _expected_rows(JAN, FEB, MAR)


def test_only_months_with_new_late_arriving_files_are_reloaded(spark, tmp_path, lake):
    _publish_source_archives(tmp_path, JAN)
    _publish_source_archives(tmp_path, FEB)
    report = monthly.backfill(spark, lake, JAN, FEB)
    write_file(
        tmp_path / f"the lake/bronze/socios/snapshot_date={FEB}/socios3.csv",
        b"00000001;2;CRIS;D3;49",
    )
    assert monthly.reload_late_months(spark, lake) == (FEB,)
    assert _read_published_rows(spark, report) == _expected_rows(JAN) + Counter(
        [(FEB, "00000001", 3, True, True)]
    )
    assert monthly.reload_late_months(spark, lake) == ()
    assert list_finished_snapshots(spark, lake.gold) == [JAN, FEB]


def test_web_ingestion_requires_every_configured_page(
    spark, tmp_path, lake, monkeypatch
):
    # The URL is a placeholder; requests are served from a local mirror.
    monkeypatch.setattr(
        monthly, "WebSource", lambda url: MirrorSource(f"file:{tmp_path}/site")
    )
    web_config = replace(lake, source="https://registry.invalid", pages=[1, 2])
    _publish_source_archives(tmp_path, JAN)
    assert (
        "Empresas2.zip: download failed: status 404"
        in monthly.run_month(spark, web_config, JAN).failed[JAN]
    )
    write_file(tmp_path / "site/2025-01/Empresas2.zip", build_zip({}))
    assert _read_published_rows(
        spark, monthly.backfill(spark, web_config, JAN, JAN)
    ) == _expected_rows(JAN)
    assert monthly.backfill(spark, web_config, JAN, JAN).published == []


def test_web_ingestion_fails_when_source_has_unlisted_pages(
    spark, tmp_path, lake, monkeypatch
):
    # The URL is a placeholder; requests are served from a local mirror.
    monkeypatch.setattr(
        monthly, "WebSource", lambda url: MirrorSource(f"file:{tmp_path}/site")
    )
    with pytest.raises(ValueError, match="every page"):
        replace(lake, source="https://registry.invalid")
    _publish_source_archives(tmp_path, JAN)
    report = monthly.run_month(
        spark, replace(lake, source="https://registry.invalid", pages=[1]), JAN
    )
    assert report.failed == {
        JAN: "2025-01/Socios2.zip is not among the listed pages: it exists"
    }
    assert not _read_published_rows(spark, report)


def test_table_registration_rejects_conflicting_location(spark, lake):
    register_profile_table(spark, lake.database, lake.gold)
    with pytest.raises(ValueError, match="already lies on"):
        register_profile_table(
            spark, lake.database, replace(lake, gold=f"{lake.gold}2").gold
        )


def test_export_writes_header_and_preserves_current_database(spark, tmp_path, lake):
    register_profile_table(spark, lake.database, lake.gold)
    export_query(
        spark,
        "SELECT count(*) AS n, '{é}' AS text FROM cnpjs",
        lake.database,
        str(tmp_path / "out"),
    )
    assert [
        path.read_text(encoding="utf-8") for path in tmp_path.glob("out/*/*.csv")
    ] == ["n,text\n0,{é}\n"]
    assert spark.catalog.currentDatabase() == "default"


@pytest.mark.parametrize("width", [1, 2])
def test_csv_export_round_trips_losslessly(spark, tmp_path, width):
    chars = [
        "",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "é",
        "\x85",
        "\ufeff",
        "\x00",
        "0",
    ]
    values = [None, "null", *{a + b + c for a in chars for b in chars for c in chars}]
    df = make_df(
        spark,
        dict.fromkeys("ab"[:width], "string"),
        [(value,) * width for value in values],
    )
    assert row_multiset(export_csv(df, str(tmp_path)).read(spark)) == row_multiset(df)


@pytest.mark.parametrize("tables", ["messy_dir", "small_dir"])
def test_preview_returns_up_to_40_rows_from_latest_snapshot(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    gold_rows = [
        tuple(row.values())
        for row in run_duckdb_query(data_dir, layers_sql.COMPANY_PROFILE).to_pylist()
    ]
    latest_date = max(row[0] for row in gold_rows)
    latest_rows = Counter(row[1:] for row in gold_rows if row[0] == latest_date)
    preview = row_multiset(publishing.profile_preview(spark, data_dir))
    assert preview <= latest_rows and preview.total() == min(40, latest_rows.total())


def test_cli_builds_and_queries_lake(spark, tmp_path, capsys):
    def run_cli(command, exit_code=0):
        assert (
            main(
                [
                    arg.replace("@", f"{tmp_path}/").replace("~", " ")
                    for arg in command.split()
                ]
            )
            == exit_code
        )
        return capsys.readouterr().out.strip()

    _publish_source_archives(tmp_path, JAN)
    _publish_source_archives(tmp_path, FEB)
    run_cli(
        "extract empresas --run-date 2025-01-01 --source @site --target @lake/bronze --pages 1"
    )
    run_cli(
        "extract socios --run-date 2025-01-01 --source @site --target @lake/bronze --pages 1 2 3",
        exit_code=1,
    )
    run_cli(
        "silver empresas --source @lake/bronze/empresas --target @lake/silver/empresas --exact-capital"
    )
    run_cli("silver socios --source @lake/bronze/socios --target @lake/silver/socios")
    run_cli(
        "gold --companies @lake/silver/empresas --partners @lake/silver/socios --target @lake/gold"
    )
    table_args = "--gold @lake/gold --database commands"
    assert spark.table(run_cli(f"publish {table_args}")).count() == 1
    assert (
        spark.read.csv(
            run_cli(f"preview {table_args} --run-date 2025-01-01 --output @out")
        ).count()
        == 2
    )
    export_path = run_cli(
        f"export {table_args} --sql SELECT~qtde_socios~FROM~cnpjs --output @out"
    )
    assert spark.read.csv(export_path, header=True).first().qtde_socios == "2"

    settings = {
        "root": f"{tmp_path}/lake",
        "source": f"{tmp_path}/site",
        "database": "commands",
        "exact_capital": True,
    }
    write_file(
        tmp_path / "lake.json",
        json.dumps({**settings, "rules": {"partner_threshold": 1}}).encode(),
    )
    assert "2025-01-01: published" in run_cli("run @lake.json --run-date 2025-01-01")
    assert "2025-03-01: failed: no archive of empresas or socios" in run_cli(
        "backfill @lake.json --last 2025-03", exit_code=1
    )
    assert run_cli("reload @lake.json") == ""
    write_file(
        tmp_path / f"lake/bronze/socios/snapshot_date={MAR}/socios1.csv",
        b"00000001;2;ANA;D1;49",
    )
    assert "counted_rows" in run_cli("check @lake.json")
    run_cli(f"check @lake.json --snapshots {MAR}", exit_code=1)
    for query, expected_count in {
        "company_profile": 2,
        "capital_concentration": 2,
        "bronze_file_audit": 7,
    }.items():
        assert (
            spark.read.parquet(
                run_cli(f"query {query} --data @lake --output @out")
            ).count()
            == expected_count
        )

    assert (
        spark.read.parquet(
            run_cli("scan --source @site --output @out --strict")
        ).count()
        == 6
    )
    assert (
        spark.read.parquet(
            run_cli("cleanse --data @lake --target @clean --output @out")
        ).count()
        == 0
    )
    run_cli("watch --source @site --target @watched --progress @progress")
    run_cli("json --source @watched/socios --target @json --fields cnpj kind")
    assert spark.read.json(f"{tmp_path}/json").count() == 4
