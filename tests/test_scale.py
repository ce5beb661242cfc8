"""Check that query plans scale to large and skewed inputs."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyarrow.dataset import dataset
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from firmlake import workspace
from firmlake.operators import groups, ownership
from firmlake.operators.dossiers import company_dossiers
from firmlake.operators.profile import company_profiles
from firmlake.operators.skew import lookup, tiled_join, tiled_pairs, with_group_offset
from firmlake.queries import quality, reports, steps
from firmlake.sources import folders
from firmlake.sources.tables import TABLES
from tests.support import JAN, row_multiset, company_row, make_df, partner_row


def _get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _max_partition_fraction(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def as_if_large(spark):
    """Return a session that simulates large inputs by disabling auto-broadcast and using 16 KB partition thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def test_csv_parsing_avoids_shuffles_and_python_udfs_and_splits_each_line_once(
    spark, small_dir
):
    plan = _get_physical_plan(steps.scan_companies_csv(spark, small_dir))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("from_csv") == 1
    assert (
        _get_physical_plan(quality.bronze_file_audit(spark, small_dir)).count(
            "regexp_extract_all"
        )
        == 2
    )


def test_profile_scans_each_table_once_with_column_pruning(as_if_large, small_dir):
    profiles = steps.gold_projection(as_if_large, small_dir)
    profiles.collect()
    plan = _get_physical_plan(profiles).partition("Initial Plan")[0]
    assert sorted(
        re.sub(r"#\d+", "", scan)
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ) == [
        "snapshot_date,cnpj,cod_porte",
        "snapshot_date,cnpj,documento_socio,codigo_qualificacao_socio",
    ]
    assert "Python" not in plan


@pytest.mark.parametrize("hot_key", ["00000000", None])
def test_skewed_cnpj_is_distributed_across_partitions(as_if_large, hot_key):
    cnpj = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(
        F.col("id").cast("string")
    )
    df = as_if_large.range(600_000).select(
        "id", F.lit(JAN).alias("snapshot_date"), cnpj.alias("cnpj")
    )
    companies = df.withColumn("cod_porte", F.when(F.col("id") % 2 == 0, "03"))
    partners = df.withColumns(
        {"documento_socio": F.col("id"), "codigo_qualificacao_socio": F.lit("49")}
    )
    profiles = company_profiles(companies, partners)
    assert _max_partition_fraction(profiles) < 0.1
    hot_key_counts = (
        profiles.filter(F.col("cnpj").eqNullSafe(hot_key))
        .groupBy("qtde_socios", "doc_alvo")
        .count()
    )
    expected = (
        [(200_000, True, 100_000), (200_000, False, 100_000)]
        if hot_key
        else [(0, False, 200_000)]
    )
    assert row_multiset(hot_key_counts) == Counter(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_against_aggregate_allows_skew_join_splitting(as_if_large, how):
    join_key = F.when(F.col("id") % 3 > 0, F.col("id"))
    df = as_if_large.range(300_000, numPartitions=16).select(
        join_key.alias("key"), F.md5(F.bin("id")).alias("payload")
    )
    joined = lookup(df, df.groupBy("key").count(), ["key"], how).withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = Counter(joined.toArrow()["task"].to_pylist())
    assert partition_sizes.total() == 300_000 and max(partition_sizes.values()) < 30_000


def test_ranks_are_exact_without_single_partition_sort(as_if_large):
    df = as_if_large.range(50_000).withColumn("group", F.lit(None).cast("string"))
    ranked = with_group_offset(df, ["group"], ["id"], band=F.floor(F.col("id") / 100))
    assert ranked.filter("rows_before = id AND group_rows = 50000").count() == 50_000
    assert _max_partition_fraction(ranked.filter("rows_before >= 0")) < 0.1


def test_hot_key_pairs_are_unique_and_distributed_across_partitions(as_if_large):
    pairs = tiled_pairs(
        as_if_large.range(3000).withColumn("key", F.lit(1)), "key", "id"
    )
    assert (
        pairs.selectExpr("count_if(a < b)", "count(DISTINCT a, b)").first()
        == (3000 * 2999 // 2,) * 2
    )
    assert _max_partition_fraction(pairs) < 0.15


def test_large_company_chunks_are_ordered_across_partitions(as_if_large):
    members = sorted((f"D{i * 7919 % 5003}", "ANA") for i in range(5003))
    partners = make_df(
        as_if_large,
        "partners",
        [partner_row(JAN, "1", *member) for member in [(None, None), *members] * 2],
    )
    companies = make_df(as_if_large, "companies", [company_row(JAN, "1")])
    dossiers = company_dossiers(companies, partners).orderBy("chunk_no").collect()
    assert [(row.chunk_no, len(row.socios)) for row in dossiers] == list(
        enumerate([1000] * 5 + [4], start=1)
    )
    assert [tuple(member) for row in dossiers for member in row.socios] == [
        (None, None),
        *members,
    ]


def test_hub_company_does_not_cross_join_owners_and_subsidiaries(spark):
    size, hub = 100_000, F.lit("99999999")
    owner, subsidiary = (F.lpad(F.col("id") + offset, 8, "0") for offset in (0, size))

    def make_partners(cnpj, partner_type, document):
        columns = (
            F.lit(JAN),
            cnpj,
            F.lit(partner_type),
            F.lit("NOME"),
            document,
            F.lit("22"),
        )
        return spark.range(size).select(*columns).toDF(*TABLES["partners"])

    owner_edges = make_partners(hub, 1, F.rpad(owner, 14, "0"))
    subsidiary_edges = make_partners(subsidiary, 1, F.rpad(hub, 14, "0"))
    partners = (
        owner_edges.union(subsidiary_edges)
        .union(make_partners(owner, 2, owner))
        .union(make_partners(subsidiary, 2, owner))
    )
    counts = (
        ownership.look_through_counts(partners)
        .groupBy("owner_count", "final_partners")
        .count()
    )
    assert row_multiset(counts) == Counter([(size, size, 1), (size + 1, size, size)])
    assert groups.find_sister_companies(partners).isEmpty()
    assert ownership.influence(partners).orderBy(F.desc("influence")).first()[:2] == (
        "99999999",
        size,
    )


def _make_ownership_df(ids_df, subsidiary_id, owner_id):
    document = F.rpad(F.lpad(owner_id, 8, "0"), 14, "0")
    columns = (
        F.lit(JAN),
        F.lpad(subsidiary_id, 8, "0"),
        F.lit(1),
        F.lit("NOME"),
        document,
        F.lit("22"),
    )
    return ids_df.select(*columns).toDF(*TABLES["partners"])


@pytest.fixture
def stored_rows(monkeypatch):
    """Record the row count of every Parquet table written during the test."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(dataset(path.removeprefix("file:")).count_rows())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return row_counts


def test_long_chain_and_cycle_are_counted_without_materializing_transitive_closure(
    spark, stored_rows
):
    size, node_id = 100_000, F.col("id")
    chain = _make_ownership_df(spark.range(1, size + 1), node_id, node_id - 1)
    cycle = _make_ownership_df(
        spark.range(size), 2 * size + node_id, 2 * size + (node_id + 1) % size
    )
    corporate_partners = chain.union(cycle)
    # Each person is a partner in two companies in the chain and two in the cycle.
    person_id = (F.col("cnpj").cast("int") % (size // 2)).cast("string")
    individual_partners = corporate_partners.withColumns(
        {"tipo_socio": F.lit(2), "documento_socio": person_id}
    )
    counts = ownership.look_through_counts(
        corporate_partners.union(individual_partners)
    )
    chain_condition = (
        f"owner_count = int(cnpj) AND final_partners = least(int(cnpj), {size // 2})"
    )
    cycle_condition = f"int(cnpj) > {size} AND owner_count = {size - 1} AND final_partners = {size // 2}"
    match_counts = counts.selectExpr(
        "count(*)", f"count_if({chain_condition})", f"count_if({cycle_condition})"
    )
    assert match_counts.first() == (2 * size, size, size)
    assert max(stored_rows) < 20 * size


def test_companies_sharing_only_one_of_two_partners_are_not_candidate_pairs(
    spark, monkeypatch
):
    candidate_counts = []

    def tiled_pairs_spy(*args):
        candidate_counts.append((pairs := tiled_pairs(*args)).count())
        return pairs

    monkeypatch.setattr(groups, "tiled_pairs", tiled_pairs_spy)
    grid_cells = [
        (f"{row}/{column}", row, column) for row in range(200) for column in range(200)
    ] + [("twin", 0, 0)]
    rows = [
        partner_row(JAN, cnpj, document)
        for cnpj, row, column in grid_cells
        for document in (f"R{row}", f"C{column}")
    ]
    assert row_multiset(
        groups.find_sister_companies(make_df(spark, "partners", rows))
    ) == Counter([("0/0", "twin", 2, 1.0)])
    assert candidate_counts == [1]


def test_join_key_skewed_on_both_sides_is_distributed_across_partitions(as_if_large):
    df = as_if_large.range(2100).withColumn("key", F.greatest("id", F.lit(1999)))
    joined = tiled_join(df, df.withColumnRenamed("id", "other"), ["key"])
    assert joined.count() == joined.distinct().count() == 2000 * 2000 + 100
    assert _max_partition_fraction(joined) < 0.15


def test_top_targets_are_limited_to_ten_before_shuffle(spark, small_dir):
    assert re.search(
        "WindowGroupLimit.*10, Partial",
        _get_physical_plan(reports.top_targets_by_legal_form(spark, small_dir)),
    )


def test_intermediate_tables_are_written_to_shared_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        workspace.get_checkpoint_root(spark).removeprefix("file:") in file
        for file in files
    )


def test_cleanup_deletes_only_intermediate_tables(spark, tmp_path):
    intermediate_df = workspace.materialize(spark.range(3))
    intermediate_df.write.parquet(str(tmp_path / "own"))
    external_df = spark.read.parquet(str(tmp_path / "own"))
    intermediate_files = intermediate_df.inputFiles()
    workspace.release(intermediate_df, external_df)
    folders.delete_temp_folder(
        spark, folders.qualify_path(spark, str(tmp_path / "own"))
    )
    assert external_df.count() == 3 and not any(
        folders.exists(spark, file) for file in intermediate_files
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_root(cluster_session)
