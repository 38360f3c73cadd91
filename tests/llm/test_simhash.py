"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re
import string
from collections import defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from surveystar.llm.simhash import (
    drop_near_duplicates,
    find_duplicate_groups,
    find_hamming_edges,
)
from surveystar.operators.lineage import materialize
from tests.helpers import assert_same_rows, frame, as_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, random_prose

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text):
    words = re.findall(r"[^ \t-\r]+", text.translate(LOWER))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def to_signed_int64(value):
    return (value ^ 2**63) - 2**63


def connected_component_ids(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_hamming_pairs(fingerprints, max_distance):
    nodes = list(fingerprints)
    bits = np.array(list(fingerprints.values())).view(np.uint64)
    return [
        (nodes[a], nodes[b])
        for a, b in np.argwhere(np.bitwise_count(bits ^ bits[:, None]) <= max_distance)
    ]


def generate_near_duplicates():
    words = random_prose(400, seed=5).split()
    rng = random.Random(0)
    for n in range(60):
        words[rng.randrange(len(words))] = f"edit{n}"
        yield 200 - n, " ".join(words)


def expected_duplicate_groups(rows):
    """Return each duplicate group's ``(doc_id, fingerprint, text)`` rows, with the row to retain first."""
    fingerprinted_rows = [
        (doc_id, fingerprint(text or ""), text) for doc_id, text in rows
    ]
    fingerprints = {simhash: simhash for _, simhash, _ in fingerprinted_rows}
    component_ids = connected_component_ids(
        fingerprints, brute_force_hamming_pairs(fingerprints, 2)
    )
    groups = defaultdict(list)
    for row in sorted(
        fingerprinted_rows,
        key=lambda row: (row[0] is None, row[0], row[1], row[2] is not None, row[2]),
    ):
        groups[component_ids[row[1]]].append(row)
    assert len(groups) < len(fingerprints) - 10
    return groups.values()


EXACT_DUPLICATES = [(300 + n, EDGE_CASE_ROWS[13][1].upper()) for n in range(50)]

CORPORA = {
    "unique ids": [
        *enumerate(EDGE_CASE_TEXTS),
        *generate_near_duplicates(),
        *EXACT_DUPLICATES,
        (None, "x"),
    ],
    "repeated rows": [
        *EDGE_CASE_ROWS,
        *generate_near_duplicates(),
        *EXACT_DUPLICATES,
        (None, "x"),
    ],
    "shared ids": [
        (doc_id % 3, text)
        for doc_id, text in [*enumerate(EDGE_CASE_TEXTS), *generate_near_duplicates()]
    ],
    "few ids": [
        (None if doc_id % 7 else doc_id, text)
        for doc_id, text in [*generate_near_duplicates(), *EXACT_DUPLICATES]
    ],
}


@pytest.mark.parametrize("rows", CORPORA.values(), ids=CORPORA)
def test_groups_and_deduplicated_rows_match_brute_force(spark, at_scale, rows):
    docs = documents(spark, rows)
    groups = expected_duplicate_groups(rows)
    assert_same_rows(
        find_duplicate_groups(docs),
        [(*row[:2], group[0][0]) for group in groups for row in group],
    )
    assert_same_rows(
        drop_near_duplicates(docs),
        documents(spark, [group[0][::2] for group in groups]),
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_bits"), [(0, 12), (1, 3), (2, 12), (2, 4), (3, 6), (4, 12)]
)
def test_connected_components_match_brute_force_with_split_buckets(
    spark, max_distance, bucket_bits
):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(2))]
    bit_ranges = [range(64), range(32), range(32, 64)]

    def generate_noise_mask():
        return sum(
            1 << bit
            for bit in rng.sample(
                rng.choice(bit_ranges), rng.randint(1, 2 * max_distance + 1)
            )
        )

    fingerprints = {
        simhash: simhash
        for simhash in (
            to_signed_int64(centre ^ generate_noise_mask())
            for centre in centres
            for _ in range(300)
        )
    }
    fingerprints_df = materialize(
        frame(spark, "fingerprint bigint", list(zip(fingerprints)))
    )
    edges = as_tuples(find_hamming_edges(fingerprints_df, max_distance, bucket_bits))
    assert connected_component_ids(fingerprints, edges) == connected_component_ids(
        fingerprints, brute_force_hamming_pairs(fingerprints, max_distance)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, random_prose(90)),
        (3, random_prose(90).upper()),
        (3, random_prose(90).upper()),
        (8, None),
        (9, " "),
        (None, random_prose(90)),
    ]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)),
        documents(spark, [rows[1], rows[3]]),
    )
