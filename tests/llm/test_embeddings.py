"""Tests for near-duplicate vector detection against a brute-force reference."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from rollbook.llm.embeddings import CosineHashing, near_duplicate_vectors
from tests.llm.corpus import reference_connected_components, with_colliding_columns
from tests.support import collect_rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def l2_normalize(vector) -> np.ndarray:
    return np.array(vector) / math.hypot(*vector)


def brute_force_duplicates(rows: list[tuple]) -> Counter:
    valid_rows = [
        (row_index, vec_id, l2_normalize(vector), label)
        for row_index, (vec_id, vector, label) in enumerate(rows)
        if None not in (vec_id, vector, label, *(vector or []))
        and any(vector)
        and all(map(math.isfinite, vector))
    ]
    edges = [
        (a, b)
        for a, b in combinations(valid_rows, 2)
        if a[3] == b[3] and len(a[2]) == len(b[2]) and a[2] @ b[2] >= 0.98
    ]
    degrees = Counter(endpoint[0] for edge in edges for endpoint in edge)
    component_by_id = reference_connected_components(
        {row[0] for row in rows} - {None}, [(a[1], b[1]) for a, b in edges]
    )
    return Counter(
        (n, degrees[row_index], component_by_id.get(n), component_by_id.get(n) == n)
        for row_index, (n, _, _) in enumerate(rows)
    )


@pytest.mark.parametrize("block_weight", [16, 512])
def test_near_duplicates_match_brute_force_on_edge_cases(spark, block_weight):
    rng = np.random.default_rng(3)
    centroid = l2_normalize(rng.normal(size=16))
    repeated_vector = l2_normalize(rng.normal(size=16))
    vectors = [
        *(
            centroid + rng.normal(0, noise_std, 16)
            for noise_std in np.linspace(0.001, 0.06, 120)
        ),
        *[repeated_vector] * 40,
        repeated_vector * 1e300,
        repeated_vector * 1e-300,
        -repeated_vector,
        *rng.normal(size=(60, 16)),
        *([math.cos(0.15 * n), math.sin(0.15 * n)] for n in range(20)),
        [1, 0, 0],
    ]
    rows = [
        (900 - n, [float(x) for x in vector], 1) for n, vector in enumerate(vectors)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows += [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (20, rows[0][1], 2),
        (21, rows[0][1], None),
        (22, rows[0][1], None),
        rows[5],
    ]
    rows += [(None, rows[0][1], 1)]
    embeddings_df = with_colliding_columns(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA)
    )
    hashing = CosineHashing(miss_probability=1e-7)
    result_df = near_duplicate_vectors(embeddings_df, "label", hashing, block_weight)
    assert Counter(collect_rows(result_df)) == brute_force_duplicates(rows)


def test_lsh_matches_pairs_at_threshold_and_separates_orthogonal_vectors():
    rng = np.random.default_rng(0)
    hashing = CosineHashing(0.98, 1e-3).sized_for(20_000)
    base, orthogonal = np.linalg.qr(rng.normal(size=(20_000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    similar = 0.98 * base + math.sqrt(1 - 0.98**2) * orthogonal
    base_buckets, similar_buckets, orthogonal_buckets = (
        hashing.buckets(v, np.zeros(len(v), np.int64))
        for v in (base, similar, orthogonal)
    )
    assert (base_buckets == similar_buckets).any(
        axis=1
    ).mean() > 1 - 3 * hashing.miss_probability
    assert (base_buckets == orthogonal_buckets).any(axis=1).mean() < 1e-3


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_vectors(spark.createDataFrame([], EMBEDDING_SCHEMA)).count() == 0
    )
