"""Test the bronze, silver and gold layers. All companies, people and malformed lines are synthetic."""

import json
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from firmlake.config import LakeConfig
from firmlake.datasets import COMPANIES, GOLD_COLUMNS, PARTNERS
from firmlake.functions.rules import ProfileRules
from firmlake.operators.profile import company_profiles
from firmlake.plans import layers, quality
from firmlake.plans.cleansing import cleanse
from firmlake.sources.parts import replace_part_files
from firmlake.sources.snapshots import (
    list_finished_snapshots,
    read_snapshots,
    replace_snapshots,
    snapshot_folder,
)
from firmlake.sources.tables import read_line_table, read_silver
from tests.support import (
    FEB,
    JAN,
    row_multiset,
    company_row,
    get_file_mtimes,
    make_df,
    partner_row,
    write_file,
)

COMPANY_CSV = r""""00000001";"AÇÃO LTDA";"2062";"49";"1000,00";"03"
"00000002";"A;B SA";"2062";"49";"0,00";"03"
"00000003";"SEM SÓCIOS";"2135";"50";"123456789,12";"03"
"00000004";"OUTRO PORTE";"x";"05";"1.234,56";"05"
"00000005";"DIZ ""OI"" SA";"2062";"49";"";"3"
"00000006";"CURTA"
"00000007";"BARRA\";"2062";"49";"7,5";"03";"extra"
"00000008";"DUPLA";"2062";"49";"1,00";"03"
"00000008";"DUPLA";"2062";"49";"1,00";"01"
"";"SEM CHAVE";"2062";"49";"1,00";"03"
""".encode("latin-1")
PARTNER_CSV = """"00000001";"2";"JOÃO";"D1";"49"
"00000001";"2";"INÊS";"D2";"23";"extra";"extra"
"00000002";"2";"UM";"D3";"49"
"00000002";"3";"OUTRO";"D3";"XX"
"00000004";"2";"A";"D4";"023"
"00000004";"2";"B";"D5";""
"00000005";"2";"A";"D4";"22"
"00000005";"2";"B";"D5";"22"
"00000006";"2";"A";"D4";"22"
"00000006";"2";"B";"D5";"22"
"00000007";"3";"SEM DOC";"";"23"
"00000008";"2";"A";"D4";"22"
"00000008";"2";"B";"D5";"22"
"00000099";"2";"ÓRFÃO";"D9";"23"
"";"2";"SEM CHAVE";"D9";"23"
""".encode("latin-1")
EXPECTED_GOLD_ROWS = [
    ("00000001", 2, True, True),
    ("00000002", 1, False, False),
    ("00000003", 0, False, False),
    ("00000004", 2, True, False),
    ("00000005", 2, False, False),
    ("00000006", 2, False, False),
    ("00000007", 0, True, False),
    ("00000008", 2, False, True),
    ("00000008", 2, False, False),
    (None, 0, False, False),
]


def _write_bronze_files(root, snapshot, companies=COMPANY_CSV, partners=PARTNER_CSV):
    write_file(
        root / f"bronze/empresas/snapshot_date={snapshot}/empresas1.csv", companies
    )
    write_file(root / f"bronze/socios/snapshot_date={snapshot}/socios1.csv", partners)


def _read_gold_rows(spark, lake):
    return row_multiset(read_snapshots(spark, lake.gold, GOLD_COLUMNS))


def _get_january_mtimes(root):
    return {
        path: mtime
        for path, mtime in get_file_mtimes(root).items()
        if str(JAN) in str(path)
    }


@pytest.fixture
def lake(spark, tmp_path):
    lake = LakeConfig.under(str(tmp_path))
    _write_bronze_files(tmp_path, JAN)
    _write_bronze_files(tmp_path, FEB)
    layers.build_layers(spark, lake)
    return lake


@pytest.mark.parametrize(
    ("exact", "capital"), [(False, 123456792.0), (True, Decimal("123456789.12"))]
)
def test_build_layers_produces_expected_silver_and_gold_rows(
    spark, tmp_path, exact, capital
):
    lake = LakeConfig.under(str(tmp_path), exact_capital=exact)
    _write_bronze_files(tmp_path, JAN)
    layers.build_layers(spark, lake)
    assert _read_gold_rows(spark, lake) == Counter(
        (JAN, *row) for row in EXPECTED_GOLD_ROWS
    )
    silver = {
        row.cnpj: row for row in spark.read.parquet(lake.silver_of(COMPANIES)).collect()
    }
    assert [silver[f"0000000{digit}"].capital_social for digit in "3456"] == [
        capital,
        None,
        None,
        None,
    ]
    assert [silver[f"0000000{digit}"].razao_social for digit in "157"] == [
        "AÇÃO LTDA",
        'DIZ "OI" SA',
        "BARRA\\",
    ]


@pytest.mark.parametrize(
    ("companies", "rows"),
    [(b"00000002;;;;;03", [(FEB, "00000002", 1, False, False)]), (b"", [])],
)
def test_rerun_overwrites_only_requested_snapshot(
    spark, tmp_path, lake, companies, rows
):
    january_mtimes = _get_january_mtimes(tmp_path)
    _write_bronze_files(tmp_path, FEB, companies)
    layers.build_layers(spark, lake, [FEB])
    assert _read_gold_rows(spark, lake) == Counter(
        [*rows, *((JAN, *row) for row in EXPECTED_GOLD_ROWS)]
    )
    assert spark.read.parquet(lake.silver_of(COMPANIES)).count() == len(
        EXPECTED_GOLD_ROWS
    ) + len(rows)
    assert _get_january_mtimes(tmp_path) == january_mtimes


def test_late_arriving_partner_file_reloads_only_its_snapshot(spark, tmp_path, lake):
    january_mtimes = _get_january_mtimes(tmp_path)
    write_file(
        tmp_path / f"bronze/socios/snapshot_date={FEB}/socios2.csv",
        b"00000002;2;TARDE;D7;23",
    )
    landing_times = [
        (JAN, datetime(2025, 1, 1, 23, 59, tzinfo=timezone.utc)),
        (FEB, datetime(2025, 2, 2, 0, 0, tzinfo=timezone.utc)),
    ]
    schema = {"snapshot_date": "date", "landed_at": "timestamp_ltz"}
    assert layers.reload_late_snapshots(
        lake, make_df(spark, schema, landing_times)
    ) == (FEB,)
    assert (FEB, "00000002", 2, True, True) in _read_gold_rows(spark, lake)
    assert _get_january_mtimes(tmp_path) == january_mtimes


def test_failed_write_preserves_existing_snapshots(spark, lake):
    rows_before = _read_gold_rows(spark, lake)
    failing_df = read_snapshots(spark, lake.gold, GOLD_COLUMNS).filter(
        F.assert_true(F.col("cnpj").isNotNull()).isNull()
    )
    with pytest.raises(Exception, match="not true"):
        replace_snapshots(failing_df, lake.gold, [JAN, FEB])
    assert _read_gold_rows(spark, lake) == rows_before


def test_missing_source_raises_instead_of_writing_empty_snapshot(spark, tmp_path, lake):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        layers.build_silver(
            spark,
            COMPANIES,
            str(tmp_path / "mistyped"),
            lake.silver_of(COMPANIES),
            [JAN],
        )
    assert spark.read.parquet(lake.silver_of(COMPANIES)).count() == 2 * len(
        EXPECTED_GOLD_ROWS
    )


def test_unpartitioned_source_uses_given_snapshot_date(spark, tmp_path):
    source = str(tmp_path / "in")
    target = str(tmp_path / "out")
    write_file(tmp_path / "in/any name", "1;2;INÊS\r\n".encode())
    with pytest.raises(ValueError, match="name the one snapshot"):
        layers.build_silver(spark, PARTNERS, source, target)
    layers.build_silver(spark, PARTNERS, source, target, [FEB], encoding="UTF-8")
    assert row_multiset(spark.read.parquet(target)) == Counter(
        [("1", 2, "INÊS", None, None, FEB)]
    )


def test_gold_accepts_silver_partition_paths_and_rejects_null_snapshot_date(
    spark, lake
):
    partition_paths = [
        snapshot_folder(lake.silver_of(dataset), JAN) for dataset in lake.datasets
    ]
    rows_before = _read_gold_rows(spark, lake)
    layers.build_gold(spark, *partition_paths, lake.gold, [JAN])
    with pytest.raises(Exception, match="rows with no snapshot_date"):
        layers.build_gold(spark, *partition_paths, lake.gold)
    with pytest.raises(ValueError, match="name the one snapshot"):
        layers.build_gold(spark, *partition_paths, lake.gold, [JAN, FEB])
    assert _read_gold_rows(spark, lake) == rows_before and list_finished_snapshots(
        spark, lake.gold
    ) == [JAN, FEB]


@pytest.mark.parametrize("snapshots", [[FEB], None])
def test_missing_partner_partition_raises_instead_of_writing_zero_counts(
    spark, tmp_path, lake, snapshots
):
    layers.build_silver(
        spark, PARTNERS, lake.bronze_of(PARTNERS), f"{tmp_path}/january", [JAN]
    )
    mtimes_before = get_file_mtimes(lake.gold)
    with pytest.raises(FileNotFoundError, match=f"january/snapshot_date={FEB}"):
        layers.build_gold(
            spark,
            lake.silver_of(COMPANIES),
            f"{tmp_path}/january",
            lake.gold,
            snapshots,
        )
    assert get_file_mtimes(lake.gold) == mtimes_before


def test_unpartitioned_gold_is_overwritten_in_place_and_preserved_on_failure(
    spark, tmp_path, lake
):
    companies_path, partners_path = (
        snapshot_folder(lake.silver_of(dataset), JAN) for dataset in lake.datasets
    )
    target = f"{tmp_path}/plain gold/{JAN}"
    empty_path = tmp_path / "empty"
    empty_path.mkdir()

    def build_and_read_gold(*sources):
        layers.build_month_gold(spark, *map(str, sources), target)
        return row_multiset(spark.read.parquet(target))

    replace_part_files(
        spark.read.parquet(lake.gold).drop("snapshot_date").repartition(3),
        target,
        "profiles",
    )
    assert build_and_read_gold(companies_path, partners_path) == Counter(
        EXPECTED_GOLD_ROWS
    )
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(FileNotFoundError, match="mistyped"):
        build_and_read_gold(companies_path, tmp_path / "mistyped")
    with pytest.raises(FileExistsError, match="did not write"):
        layers.build_month_gold(
            spark, companies_path, partners_path, target=partners_path
        )
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert build_and_read_gold(companies_path, empty_path) == Counter(
        (cnpj, 0, False, False) for cnpj, *_ in EXPECTED_GOLD_ROWS
    )
    assert build_and_read_gold(empty_path, partners_path) == Counter()


def test_cleansing_writes_repaired_tables_and_records_each_repair(spark, tmp_path):
    companies = (
        "cnpj;razao_social\n1.2;AÇÃO;2062;49;R$ 1.500,75; 3\n".encode()
        + b"\n123456789;S\xd3;1;1;1.500;003\n"
    )
    _write_bronze_files(
        tmp_path, JAN, companies, b"00000012;2;ANA;D1;49\n12 ;2;BIA;D2;23\n"
    )
    bronze_mtimes = get_file_mtimes(tmp_path / "bronze")
    clean_lake = LakeConfig.under(f"{tmp_path}/clean")
    result = cleanse(
        *(
            read_line_table(spark, str(tmp_path), dataset)
            for dataset in clean_lake.datasets
        ),
        clean_lake,
    )
    assert row_multiset(result) == Counter(
        [
            (JAN, 1, 2, "00000012", "AÇÃO", 1500.75, "03", 2, True, True, False),
            (JAN, 1, 4, "123456789", "SÓ", 1.5, "003", 0, False, False, False),
        ]
    )
    assert _read_gold_rows(spark, clean_lake) == Counter(
        [(JAN, "00000012", 2, True, True), (JAN, "123456789", 0, False, False)]
    )
    repairs = spark.read.parquet(f"{clean_lake.results}/repairs").select(
        "dataset", "line_no", F.concat_ws(" ", "repairs")
    )
    assert row_multiset(repairs) == Counter(
        [
            ("empresas", 1, "header"),
            ("empresas", 2, "encoding cnpj capital_social cod_porte"),
            ("socios", 2, "cnpj"),
        ]
    )
    assert get_file_mtimes(tmp_path / "bronze") == bronze_mtimes


def test_json_conversion_writes_unescaped_accents_and_nulls_without_modifying_source(
    spark, tmp_path
):
    write_file(
        tmp_path / f"in/snapshot_date={JAN}/socios1.csv",
        '007;"INÊS\\";\n'.encode("latin-1"),
    )
    source_mtimes = get_file_mtimes(tmp_path / "in")
    layers.convert_to_json(
        spark,
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        ["id", "full.name", "empty", "width"],
    )
    (json_file,) = tmp_path.glob(f"out/snapshot_date={JAN}/*.json")
    assert "INÊS" in json_file.read_text(encoding="utf-8")
    assert json.loads(json_file.read_bytes()) == {
        "id": "007",
        "full.name": "INÊS\\",
        "empty": "",
        "width": None,
    }
    assert get_file_mtimes(tmp_path / "in") == source_mtimes


def test_check_quarantines_invalid_lines_and_raises_on_reconciliation_mismatch(
    spark, tmp_path, lake
):
    def get_quarantined_lines():
        quarantine_df = quality.read_quarantine(spark, f"{lake.results}/quarantine")
        return sorted(
            row_multiset(
                quarantine_df.filter("dataset = 'empresas'").select(
                    "snapshot_date", "line_no"
                )
            )
        )

    reconciliation_df = quality.check_lake(spark, lake)
    assert row_multiset(reconciliation_df) == Counter(
        (day, 25, 0, 10, 15, 10, 1, 1, 1, 1, 11) for day in (JAN, FEB)
    )
    assert get_quarantined_lines() == [
        (day, line_no) for day in (JAN, FEB) for line_no in (4, 6, 10)
    ]
    _write_bronze_files(tmp_path, FEB, companies=b"00000001;A;1;1;1;03")
    with pytest.raises(quality.ReconciliationError):
        quality.check_lake(spark, lake, [FEB])
    assert get_quarantined_lines() == [(JAN, 4), (JAN, 6), (JAN, 10)]


def test_profiles_are_unaffected_by_duplicate_or_reordered_partners(spark, messy_dir):
    companies, partners = read_silver(spark, messy_dir)
    duplicated_df = partners.union(partners).repartition(5)
    assert row_multiset(company_profiles(companies, duplicated_df)) == row_multiset(
        company_profiles(companies, partners)
    )


def test_profile_rules_are_configurable(spark):
    companies = make_df(
        spark,
        "companies",
        [
            company_row(JAN, "1", "05"),
            company_row(JAN, "1", "03"),
            company_row(JAN, "2", "05"),
        ],
    )
    partners = make_df(spark, "partners", [partner_row(JAN, "1", "D1", role="37")])
    rules = ProfileRules(foreign_role=37, target_size="05", partner_threshold=0)
    assert row_multiset(company_profiles(companies, partners, rules)) == Counter(
        [
            (JAN, "1", 1, True, True),
            (JAN, "1", 1, True, False),
            (JAN, "2", 0, False, False),
        ]
    )
