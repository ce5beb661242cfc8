"""Build size-bounded documents containing each company's profile and its nested partners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.rules import DEFAULT_RULES, ProfileRules
from firmlake.operators.profile import non_null_company_totals
from firmlake.operators.skew import lookup, with_group_offset
from firmlake.workspace import materialize

_PARTNER_COLUMNS = ["documento_socio", "nome_socio"]
_PROFILE_FIELDS = ["qtde_socios", "flag_socio_estrangeiro", "doc_alvo"]


def company_dossiers(
    companies: DataFrame,
    partners: DataFrame,
    chunk_size: int = 1000,
    rules: ProfileRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one document per company and chunk of up to ``chunk_size`` sorted partners, for a single snapshot."""
    members = materialize(
        partners.filter(F.col("cnpj").isNotNull())
        .select("cnpj", *_PARTNER_COLUMNS)
        .distinct()
    )
    chunk_count = F.ceil(F.count("*") / chunk_size).cast("int").alias("chunks")
    large_companies = materialize(
        members.groupBy("cnpj").agg(chunk_count).filter(F.col("chunks") > 1)
    )
    profiles = non_null_company_totals(companies, partners, rules).join(
        large_companies, "cnpj", "left"
    )
    chunk_headers = profiles.withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(1), F.coalesce("chunks", F.lit(1))))
    )
    return (
        chunk_headers.unionByName(
            _assign_chunks(members, large_companies, chunk_size),
            allowMissingColumns=True,
        )
        .groupBy("cnpj", "chunk_no")
        .agg(
            *(F.max(name).alias(name) for name in _PROFILE_FIELDS),
            F.sort_array(F.collect_list("member")).alias("socios"),
        )
        .dropna(subset=_PROFILE_FIELDS)
    )


def _assign_chunks(
    members: DataFrame, large_companies: DataFrame, chunk_size: int
) -> DataFrame:
    """Assign a ``chunk_no`` to each ``member``. Only companies that span multiple chunks need sorting."""
    by_range = lookup(
        members, large_companies, ["cnpj"], "left_semi"
    ).repartitionByRange("cnpj", *_PARTNER_COLUMNS)
    # Range boundaries are sampled, so materialize the rows to keep partition IDs stable.
    partitioned = materialize(by_range.withColumn("slice", F.spark_partition_id()))
    ranked = with_group_offset(partitioned, ["cnpj"], _PARTNER_COLUMNS, F.col("slice"))
    all_members = ranked.unionByName(
        lookup(members, large_companies, ["cnpj"], "left_anti"),
        allowMissingColumns=True,
    )
    chunk_no = (F.floor(F.zeroifnull("rows_before") / chunk_size) + 1).cast("int")
    return all_members.select(
        "cnpj", chunk_no.alias("chunk_no"), F.struct(*_PARTNER_COLUMNS).alias("member")
    )
