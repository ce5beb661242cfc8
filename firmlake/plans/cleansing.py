"""Build a cleansed copy of the registry alongside the original, with an audit log of every repair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.config import LakeConfig
from firmlake.datasets import COMPANIES, PARTNERS, PROFILE_COLUMNS, SNAPSHOT, Dataset
from firmlake.operators.profile import with_profile
from firmlake.operators.repairs import LINE_KEY, repair_records
from firmlake.operators.timeline import Timeline
from firmlake.plans.layers import build_gold
from firmlake.session import run_concurrently
from firmlake.sources.snapshots import replace_snapshots
from firmlake.workspace import materialize


def cleanse(
    company_lines: DataFrame, partner_lines: DataFrame, target_lake: LakeConfig
) -> DataFrame:
    """Repair two line tables and write silver and gold to a separate lake, leaving the inputs unchanged.

    Every repaired or dropped line is logged under ``<results>/repairs``. Returns each cleansed company row with
    its source line key, its profile and ``was_target``, the target flag computed from the unrepaired data.
    """
    lines = {COMPANIES.name: company_lines, PARTNERS.name: partner_lines}
    snapshots = Timeline.of(company_lines.unionByName(partner_lines)).dates

    def repair_dataset(dataset: Dataset) -> DataFrame:
        records = materialize(repair_records(lines[dataset.name], dataset))
        silver_rows = records.filter("NOT is_header").select(*dataset.silver_columns)
        replace_snapshots(silver_rows, target_lake.silver_of(dataset), snapshots)
        repairs = records.filter(F.size("repairs") > 0).select(*LINE_KEY, "repairs")
        replace_snapshots(
            repairs, f"{target_lake.results}/repairs/dataset={dataset.name}", snapshots
        )
        return records

    companies, partners = run_concurrently(
        company_lines.sparkSession, repair_dataset, target_lake.datasets
    )
    silver_paths = target_lake.silver_of(COMPANIES), target_lake.silver_of(PARTNERS)
    build_gold(
        company_lines.sparkSession,
        *silver_paths,
        target_lake.gold,
        snapshots,
        target_lake.rules,
    )

    output_cols = [
        *LINE_KEY,
        "cnpj",
        "razao_social",
        "capital_social",
        "cod_porte",
        *list(PROFILE_COLUMNS)[1:],
    ]
    profiles = with_profile(
        companies.filter("NOT is_header"),
        partners.filter("NOT is_header"),
        target_lake.rules,
    )
    originals = profiles.select(
        F.struct(*output_cols).alias("now"),
        SNAPSHOT,
        "original.cnpj",
        "original.cod_porte",
    )
    original_profiles = with_profile(
        originals, partners.select(SNAPSHOT, "original.*"), target_lake.rules
    )
    return original_profiles.select("now.*", F.col("doc_alvo").alias("was_target"))
