"""Test connected components, hierarchy rollups and spelling clusters against brute-force implementations."""

import random
import re
import string
from collections import Counter

import pytest

from surveystar.operators import hierarchy
from surveystar.operators.components import connected_components
from surveystar.quality.spelling import cluster_spelling_variants
from tests.helpers import (
    assert_same_rows,
    parametrize_queries,
    frame,
    scratch_tables,
    read_table_rows,
)


def expected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.parametrize("last_pass_links", [0, 40, 1000])
def test_components_of_chains_stars_and_cycles(spark, last_pass_links):
    chain_nodes = random.Random(0).sample(range(301), 301)
    chain = list(zip(chain_nodes, chain_nodes[1:]))
    star = [(1300, 1001 + n) for n in range(200)]
    cycle = [(2000 + n, 2000 + (n + 1) % 9) for n in range(9)]
    edges = chain + star + cycle + [(5, 4), (3000, 3001), (3001, 3001)]

    with scratch_tables(spark) as count_remaining_tables:
        components_df = connected_components(
            frame(spark, "node bigint, other bigint", edges), last_pass_links
        )
        expected = expected_components({node for edge in edges for node in edge}, edges)
        assert_same_rows(
            components_df,
            [(node, min(component)) for node, component in expected.items()],
        )
        assert count_remaining_tables() == 1


def expected_rollup(parents):
    """Compute each node's subtree weight and height by traversing ancestors, using node IDs as weights."""
    weights, heights = Counter(), Counter()
    for start in parents:
        node, visited = start, set()
        while node in parents and node not in visited:
            weights[node] += start
            heights[node] = max(heights[node], len(visited))
            visited.add(node)
            node = parents[node]
    return [(node, weights[node], heights[node]) for node in parents]


@pytest.mark.parametrize(
    "parents",
    [
        {node: node + 1 for node in range(70)},
        {node: (node + 7) % 23 if node < 23 else node // 2 for node in range(90)},
        {
            node: random.Random(node).choice([None, 999, *range(120)])
            for node in range(120)
        },
        {0: 0, 1: 2, 2: 1, **{node: node - 1 for node in range(3, 20)}},
    ],
    ids=["long chain", "trees on a long loop", "random", "chain on a short loop"],
)
def test_rollup_matches_ancestor_traversal(spark, monkeypatch, parents):
    monkeypatch.setattr(hierarchy, "LOOP_STRETCH", 4)
    nodes_df = frame(
        spark,
        "node bigint, parent bigint, weight bigint",
        [(n, parent, n) for n, parent in parents.items()],
    )
    assert_same_rows(hierarchy.roll_up(nodes_df, ["weight"]), expected_rollup(parents))


def one_edit_apart(shorter, longer):
    if len(longer) - len(shorter) not in (0, 1):
        return False
    prefix_len = next(
        (index for index, (a, b) in enumerate(zip(shorter, longer)) if a != b),
        len(shorter),
    )
    return (
        shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def brute_force_clusters(labels):
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    questions = (
        re.split("[:,(]", label)[0].translate(lowercase_table)
        for label in labels
        if label is not None
    )
    counts = Counter(
        filter(
            None,
            (
                re.sub(r"\s+", " ", text, flags=re.ASCII).strip(" ")
                for text in questions
            ),
        )
    )
    clusters = expected_components(
        counts,
        [(a, b) for a in counts for b in counts if a != b and one_edit_apart(a, b)],
    )
    return [
        (
            variant,
            count,
            min(clusters[variant], key=lambda other: (-counts[other], other)),
            len(clusters[variant]),
        )
        for variant, count in counts.items()
    ]


@parametrize_queries("question_spelling_clusters")
def test_spelling_clusters_match_all_pairs_comparison(result, folder):
    labels = [label for _, label, _, _ in read_table_rows(folder, "panel_rows")]
    assert_same_rows(result, brute_force_clusters(labels))


def test_clusters_typos_transitively_at_any_position(spark):
    # Apply synthetic typos cumulatively. Occasionally apply two at once to start a new cluster.
    rng, text, labels = (
        random.Random(5),
        "pays for the ferry",
        ["a", "b", "ab", "\U0001f600b", "xyz"],
    )
    for _ in range(80):
        for _ in range(rng.choice([1, 1, 1, 1, 2])):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "e", "é", "\U0001f600"])
                + text[pos + rng.randrange(2) :]
            )
        labels += [f"{text}: yes (%)"] * rng.randrange(1, 4)
    labels += ["x" * 5000 + suffix for suffix in ("", "y", "yz", "abcd")]
    panel_df = frame(spark, "series_name string", [(label,) for label in labels])
    assert_same_rows(cluster_spelling_variants(panel_df), brute_force_clusters(labels))
