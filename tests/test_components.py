from itertools import pairwise

from lauda.operators.components import connected_components, with_component_roots


def test_components_handle_long_chains_and_hubs_across_partitions(table, uncoalesced):
    edges = [
        *pairwise(range(400)),
        *((-1, leaf) for leaf in range(1_000, 1_400)),
        (-7, -8),
        (-9, -9),
    ]
    roots = connected_components(table(edges, "left long, right long"), 20).collect()
    components = {
        frozenset(node for node, node_root in roots if node_root == root)
        for root in dict(roots).values()
    }
    assert components == set(
        map(frozenset, [range(400), [-1, *range(1_000, 1_400)], [-7, -8]])
    )


def test_isolated_node_is_its_own_root(table):
    nodes_df = table([(1,), (2,), (3,)], "node long")
    edges_df = table([(2, 3)], "left long, right long")
    roots = dict(with_component_roots(nodes_df, edges_df).collect())
    assert roots[1] == 1 and roots[2] == roots[3] != 1
