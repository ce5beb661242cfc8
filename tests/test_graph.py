import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from firmlake.operators import groups, ownership
from firmlake.operators.timeline import filter_latest_snapshot
from firmlake.queries import network
from firmlake.session import run_concurrently
from firmlake.sources.tables import read_table
from tests.by_hand import shortest_path_lengths
from tests.support import JAN, row_multiset, make_df, partner_row


def _numbered(pairs):
    """Relabel nodes with random CNPJs so that IDs are independent of the graph topology."""
    nodes = sorted({node for pair in pairs for node in pair})
    cnpj_by_node = dict(zip(nodes, random.Random(0).sample(range(10**8), len(nodes))))
    return sorted(
        {(f"{cnpj_by_node[a]:08d}", f"{cnpj_by_node[b]:08d}") for a, b in pairs}
    )


def _random_edges(num_nodes, num_edges):
    rng = random.Random(num_edges)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


GRAPH_TOPOLOGIES = {
    "sparse": _random_edges(150, 190),
    "long chain into a long ring": [(node, node + 1) for node in range(300)]
    + [(300, 160)],
    "chain of rings": [(n, n + 1) for n in range(60)]
    + [(n + 2, n) for n in range(0, 58, 4)],
    "tree with crossings": [(n // 2, n) for n in range(2, 70)]
    + [(9, 50), (33, 61), (12, 61), (5, 21)],
    "hourglass": [(n, 0) for n in range(1, 40)]
    + [(0, n) for n in range(40, 80)]
    + [(1, 41), (0, 0)],
}


@pytest.fixture
def edges():
    """Return the edges of the disjoint union of all test topologies."""
    return _numbered(
        [
            ((topology, a), (topology, b))
            for topology, pairs in GRAPH_TOPOLOGIES.items()
            for a, b in pairs
        ]
    )


def _get_nodes(edges):
    return sorted({node for edge in edges for node in edge})


def _make_partners_df(spark, edges, extra_rows=()):
    rows = [
        partner_row(JAN, owned, f"{owner}000100", name=owner, kind=1)
        for owner, owned in edges
    ]
    return make_df(spark, "partners", [*rows, *extra_rows])


def _to_undirected(edges):
    return [*edges, *((b, a) for a, b in edges)]


def test_economic_groups_match_connected_components(spark, edges):
    components = {
        node: shortest_path_lengths(_to_undirected(edges), node)
        for node in _get_nodes(edges)
    }
    expected = Counter(
        (node, min(members), len(members)) for node, members in components.items()
    )
    assert (
        row_multiset(groups.find_economic_groups(_make_partners_df(spark, edges)))
        == expected
    )


def test_finds_ultimate_parents_with_shortest_path_lengths(spark, edges):
    roots = set(_get_nodes(edges)) - {owned for owner, owned in edges if owner != owned}
    expected = Counter(
        (node, root, hops)
        for root in roots
        for node, hops in shortest_path_lengths(edges, root).items()
        if hops
    )
    assert (
        row_multiset(ownership.find_ultimate_parents(_make_partners_df(spark, edges)))
        == expected
    )


def test_finds_nearest_company_with_foreign_partner(spark, edges):
    foreign_owned = _get_nodes(edges)[::70]
    nearest = {}
    for source in foreign_owned:
        for node, hops in shortest_path_lengths(edges, source).items():
            nearest[node] = min(nearest.get(node, (hops, source)), (hops, source))
    partners = _make_partners_df(
        spark,
        edges,
        [partner_row(JAN, cnpj, None, role="023") for cnpj in foreign_owned],
    )
    assert row_multiset(ownership.trace_foreign_ownership(partners)) == Counter(
        (node, *match) for node, match in nearest.items()
    )


def test_ownership_cycles_match_strongly_connected_components(spark, edges):
    reachable = {node: shortest_path_lengths(edges, node) for node in _get_nodes(edges)}
    components = {
        node: [other for other in targets if node in reachable[other]]
        for node, targets in reachable.items()
    }
    expected = Counter(
        (node, min(members), len(members), (node, node) in edges)
        for node, members in components.items()
        if len(members) > 1 or (node, node) in edges
    )
    assert (
        row_multiset(ownership.find_ownership_cycles(_make_partners_df(spark, edges)))
        == expected
    )


def test_look_through_counts_cover_all_ancestors_regardless_of_hub_threshold(
    spark, edges
):
    rng = random.Random(0)
    documents_by_cnpj = {
        node: {f"D{rng.randrange(300)}" for _ in range(rng.randrange(4))}
        for node in _get_nodes(edges)
    }
    reversed_edges = [(owned, owner) for owner, owned in edges]
    expected = Counter()
    for cnpj, in_degree in Counter(owned for _, owned in edges).items():
        ancestors = shortest_path_lengths(reversed_edges, cnpj)
        expected[
            cnpj,
            in_degree + len(documents_by_cnpj[cnpj]),
            len(ancestors) - 1,
            len(set().union(*map(documents_by_cnpj.get, ancestors))),
        ] = 1
    rows = [
        partner_row(JAN, cnpj, document)
        for cnpj, documents in documents_by_cnpj.items()
        for document in documents
    ]
    partners = _make_partners_df(spark, edges, rows)
    counts = run_concurrently(
        spark,
        lambda hub_threshold: row_multiset(
            ownership.look_through_counts(partners, hub_threshold)
        ),
        [1000, 3],
    )
    assert counts == [expected, expected]


def _assert_exact_influence(result, edges):
    edges = [(owner, owned) for owner, owned in edges if owner != owned]
    node_index = {node: index for index, node in enumerate(_get_nodes(edges))}
    adjacency = np.zeros((len(node_index), len(node_index)))
    for owner, owned in edges:
        adjacency[node_index[owner], node_index[owned]] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    exact_scores = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(node_index), 0.15),
    )
    rows = sorted(result.collect())
    out_degrees = Counter(owner for owner, _ in edges)
    assert [row[:2] for row in rows] == [
        (node, out_degrees[node]) for node in node_index
    ]
    np.testing.assert_allclose([row.influence for row in rows], exact_scores, rtol=5e-4)


def test_influence_matches_exact_pagerank(spark, edges):
    _assert_exact_influence(ownership.influence(_make_partners_df(spark, edges)), edges)


def test_influence_converges_on_graph_with_many_cycles(spark):
    edges = _numbered(_random_edges(60, 100))
    _assert_exact_influence(ownership.influence(_make_partners_df(spark, edges)), edges)


@pytest.mark.parametrize("tables", ["messy_dir", "medium_dir"])
def test_influence_query(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    edges = ownership.ownership_edges(
        filter_latest_snapshot(read_table(spark, data_dir, "partners"))
    ).collect()
    _assert_exact_influence(network.ownership_influence(spark, data_dir), edges)


@pytest.mark.parametrize(
    "short_list", [16, 2], ids=["short lists", "short and long lists"]
)
def test_sister_company_overlap_includes_high_degree_partners(spark, short_list):
    rng = random.Random(3)
    partner_sets = {
        f"{number:04d}": {
            "hub",
            *(f"P{int(rng.paretovariate(0.4))}" for _ in range(rng.randrange(4))),
        }
        for number in range(900)
    }
    assert (
        sum("P1" in members for members in partner_sets.values()) > 256
    ), "some partner should need several tiles"
    expected = Counter(
        (
            a,
            b,
            len(partner_sets[a] & partner_sets[b]),
            len(partner_sets[a] & partner_sets[b])
            / len(partner_sets[a] | partner_sets[b]),
        )
        for a, b in itertools.combinations(partner_sets, 2)
        if len(partner_sets[a] & partner_sets[b]) > 1
    )
    rows = [
        partner_row(JAN, cnpj, "***000000**", name)
        for cnpj, members in partner_sets.items()
        for name in members
    ]
    assert (
        row_multiset(
            groups.find_sister_companies(make_df(spark, "partners", rows), short_list)
        )
        == expected
    )


def test_community_detection_separates_clusters_linked_by_weak_edges(spark):
    clusters = [
        [f"{cluster_id:04d}{member:04d}" for member in range(5)]
        for cluster_id in range(20)
    ]
    rows = [
        partner_row(JAN, cnpj, cluster[0], name)
        for cluster in clusters
        for cnpj in cluster
        for name in "ABC"
    ]
    rows += [partner_row(JAN, cluster[1], "accountant") for cluster in clusters]
    rows += [partner_row(JAN, "alone", None), partner_row(JAN, None, "accountant")]
    inter_cluster_edges = [
        (cluster[0], next_cluster[4])
        for cluster, next_cluster in itertools.pairwise(clusters)
    ]
    expected = [
        (cnpj, clusters[0][0], 100, cluster[0], 5)
        for cluster in clusters
        for cnpj in cluster
    ]
    result = groups.find_company_communities(
        _make_partners_df(spark, inter_cluster_edges, rows * 2)
    )
    assert row_multiset(result) == Counter(
        [*expected, ("alone", "alone", 1, "alone", 1)]
    )


def test_giant_component_splits_into_connected_communities_with_high_modularity(
    spark, medium_dir
):
    rows = network.company_communities(spark, medium_dir).collect()
    max_group_size = max(row.group_size for row in rows)
    community_by_cnpj = {
        row.cnpj: row.community_cnpj for row in rows if row.group_size == max_group_size
    }
    partners = filter_latest_snapshot(read_table(spark, medium_dir, "partners"))
    companies_by_partner = defaultdict(set)
    for cnpj, *partner_key in (
        partners.select("cnpj", "documento_socio", "nome_socio").dropna().collect()
    ):
        companies_by_partner[tuple(partner_key)].add(cnpj)
    cliques = [
        *companies_by_partner.values(),
        *map(set, ownership.ownership_edges(partners).collect()),
    ]
    cliques = [clique for clique in cliques if min(clique) in community_by_cnpj]
    weighted_edges = [
        (a, b, 1 / (len(clique) - 1))
        for clique in cliques
        for a, b in itertools.permutations(clique, 2)
    ]

    internal_edges = [
        (a, b)
        for a, b, _ in weighted_edges
        if community_by_cnpj[a] == community_by_cnpj[b]
    ]
    assert all(
        len(shortest_path_lengths(internal_edges, label)) == size
        for label, size in Counter(community_by_cnpj.values()).items()
    )
    total_weight = sum(weight for *_, weight in weighted_edges)
    volume_shares = Counter()
    for a, _, weight in weighted_edges:
        volume_shares[community_by_cnpj[a]] += weight / total_weight
    internal_share = (
        sum(
            weight
            for a, b, weight in weighted_edges
            if community_by_cnpj[a] == community_by_cnpj[b]
        )
        / total_weight
    )
    assert internal_share - sum(share**2 for share in volume_shares.values()) > 0.7
    assert max(Counter(community_by_cnpj.values()).values()) < max_group_size / 4
