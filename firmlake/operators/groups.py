"""Group companies by shared partners and ownership. Every function takes the partner rows of a single snapshot.

Document numbers are masked and not unique, so partners are keyed by document number and name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators import graph
from firmlake.operators.ownership import ownership_edges
from firmlake.operators.skew import lookup, tiled_join, tiled_pairs
from firmlake.workspace import materialize

_PARTNER = ["documento_socio", "nome_socio"]
# Edge weights are integer thousandths, so their sums do not depend on the order of addition.
_FULL_TIE = 1000
_FAMILY_REACH = 8


def _distinct_memberships(partners: DataFrame) -> DataFrame:
    return materialize(partners.select("cnpj", *_PARTNER).dropna().distinct())


def _shared_memberships(memberships: DataFrame) -> DataFrame:
    """Return the memberships of multi-company partners, with their company count (``reach``) and ``first_cnpj``."""
    partner_stats = memberships.groupBy(*_PARTNER).agg(
        F.count("*").alias("reach"), F.min("cnpj").alias("first_cnpj")
    )
    return lookup(memberships, partner_stats.filter(F.col("reach") > 1), _PARTNER)


def _distinct_companies(partners: DataFrame) -> DataFrame:
    return (
        partners.select("cnpj")
        .dropna()
        .union(ownership_edges(partners).select("src"))
        .distinct()
    )


def _assign_group_ids(members: DataFrame, *label_columns: str) -> DataFrame:
    """Replace each label column with the minimum CNPJ and the count of the companies sharing that label."""
    result = members = materialize(members)
    for column in label_columns:
        group_stats = members.groupBy(column).agg(
            F.min("cnpj").alias(f"{column}_cnpj"), F.count("*").alias(f"{column}_size")
        )
        result = lookup(result, group_stats, [column]).drop(column)
    return result


def find_economic_groups(partners: DataFrame) -> DataFrame:
    """Assign each company to its economic group: all companies directly or transitively connected to it."""
    # A star centred on the partner's first company gives the same connectivity as all pairwise edges.
    memberships = partners.select("cnpj", *_PARTNER).dropna()
    cnpj_ranges = memberships.groupBy(*_PARTNER).agg(
        F.min("cnpj").alias("src"), F.max("cnpj").alias("last")
    )
    star_edges = lookup(
        memberships, cnpj_ranges.filter(F.col("src") != F.col("last")), _PARTNER
    ).select("src", "cnpj")
    components = graph.connected_components(ownership_edges(partners).union(star_edges))
    companies = _distinct_companies(partners).withColumn("group", F.col("cnpj"))
    return _assign_group_ids(graph.relabel(companies, "group", components), "group")


def find_company_communities(partners: DataFrame, cohesion: float = 0.2) -> DataFrame:
    """Assign each company to its economic group and to a densely connected community within that group.

    A few professional directors and holding companies connect much of the registry into one giant component. Here
    each shared partner is a node whose edge weights decrease with the logarithm of its company count once that
    exceeds ``_FAMILY_REACH``. Families and holdings thus form communities, and the weak edges between them are cut.
    """
    ownership = ownership_edges(partners)
    shared = materialize(_shared_memberships(_distinct_memberships(partners)))
    weight = F.ceil(
        _FULL_TIE
        / F.log(float(_FAMILY_REACH), F.greatest("reach", F.lit(_FAMILY_REACH)))
    )
    partner_edges = shared.select(
        F.array(*_PARTNER).alias("src"),
        F.array("cnpj").alias("dst"),
        weight.alias("weight"),
        "first_cnpj",
    )
    stake_edges = ownership.filter(F.col("src") != F.col("dst")).select(
        F.array("src"), F.array("dst"), F.lit(_FULL_TIE)
    )
    edges = partner_edges.drop("first_cnpj").union(stake_edges)
    labels, community_edges = graph.detect_communities(
        edges, _seed_communities(partner_edges), cohesion
    )
    members = graph.relabel(
        _distinct_companies(partners).withColumn("community", F.array("cnpj")),
        "community",
        labels,
    )
    components = graph.connected_components(community_edges)
    members = graph.relabel(
        members.withColumn("group", F.col("community")), "group", components
    )
    return _assign_group_ids(members, "group", "community")


def _seed_communities(partner_edges: DataFrame) -> DataFrame:
    """Group each company's partners by ``first_cnpj`` and seed its label with a partner from the heaviest group.

    Companies with several partners in common thus start in one community, so no single edge can separate them.
    """
    partner_groups = partner_edges.groupBy("dst", "first_cnpj").agg(
        F.sum("weight").alias("weight"), F.min("src").alias("src")
    )
    seed_partner = F.max(F.struct("weight", "first_cnpj", "src"))["src"]
    return materialize(
        partner_groups.groupBy(F.col("dst").alias("node")).agg(
            seed_partner.alias("label")
        )
    )


def find_sister_companies(partners: DataFrame, probe_threshold: int = 16) -> DataFrame:
    """Find company pairs with at least two partners in common, and the Jaccard similarity of their partner sets.

    Companies with up to ``probe_threshold`` shared partners are self-joined on partner pairs, so every candidate is a
    match and a director of a million otherwise unrelated companies generates none. The few companies with more are
    probed against all memberships instead. ``probe_threshold`` affects performance but not the result.
    """
    memberships = _distinct_memberships(partners)
    shared = materialize(
        _shared_memberships(memberships).select(
            "cnpj", F.struct("reach", *_PARTNER).alias("partner")
        )
    )
    company_stats = shared.groupBy("cnpj").agg(
        F.max("partner").alias("widest"), F.count("*").alias("shared")
    )
    eligible_companies = company_stats.filter(F.col("shared") > 1).join(
        memberships.groupBy("cnpj").count(), "cnpj"
    )
    company = F.struct(
        "cnpj", "count", (F.col("shared") > probe_threshold).alias("long")
    ).alias("company")
    company_partners = materialize(
        lookup(shared, eligible_companies, ["cnpj"]).select(
            company, "partner", "widest"
        )
    )
    a = F.col("a")
    b = F.col("b")
    common_count = F.col("common")
    return (
        _sisters_by_pairs(company_partners.filter("NOT company.long"))
        .unionByName(_sisters_by_probes(company_partners))
        .select(
            a["cnpj"].alias("cnpj_a"),
            b["cnpj"].alias("cnpj_b"),
            common_count.alias("shared_partners"),
            (common_count / (a["count"] + b["count"] - common_count)).alias("overlap"),
        )
    )


def _sisters_by_pairs(company_partners: DataFrame) -> DataFrame:
    """Self-join companies on partner pairs, deriving the n partners in common from the n (n - 1) / 2 matches."""
    partner_lists = company_partners.groupBy("company").agg(
        F.collect_list("partner").alias("partners")
    )
    pairs = partner_lists.select(
        "company",
        F.explode("partners").alias("one"),
        F.explode("partners").alias("other"),
    )
    keyed = pairs.filter(F.col("one") < F.col("other")).select(
        "company", F.struct("one", "other").alias("pair")
    )
    common_count = F.round((1 + F.sqrt(1 + 8 * F.count("*"))) / 2).cast("bigint")
    return (
        tiled_pairs(materialize(keyed), "pair", "company")
        .groupBy("a", "b")
        .agg(common_count.alias("common"))
    )


def _sisters_by_probes(company_partners: DataFrame) -> DataFrame:
    """Find the sister companies of companies with long partner lists.

    Each company's most frequent partner is excluded from candidate generation (prefix filtering: Chaudhuri, Ganti
    and Kaushik, 2006) and checked only against the candidates found through its other partners.
    """
    probes = company_partners.filter(
        "company.long AND partner != widest"
    ).withColumnRenamed("company", "prober")
    index = company_partners.drop("widest")
    matches = tiled_join(probes, index, ["partner"]).filter(
        "NOT company.long OR company > prober"
    )
    candidates = matches.groupBy(
        "prober", "company", F.col("widest").alias("partner")
    ).count()
    common_count = F.col("count") + F.zeroifnull("also")
    ordered_pair = F.least("prober", "company").alias("a"), F.greatest(
        "prober", "company"
    ).alias("b")
    checked = candidates.join(
        index.withColumn("also", F.lit(1)), ["company", "partner"], "left"
    )
    return checked.filter(common_count > 1).select(
        *ordered_pair, common_count.alias("common")
    )
