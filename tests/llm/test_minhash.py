"""Tests for MinHash near-duplicate detection against a brute-force reference."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollbook.llm.jobs import text_duplicates
from rollbook.llm.minhash import Similarity, drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    reference_connected_components,
    prose,
)
from tests.support import collect_rows, collect_sorted_rows

STRICT_SIMILARITY = Similarity(shingle_words=3, threshold=0.85)


def reference_shingles(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 3]) for start in range(max(1, len(words) - 2))
    } - {()}


def brute_force_duplicates(rows: list[tuple]) -> Counter:
    shingled_docs = [(doc_id, reference_shingles(text)) for doc_id, text in rows]
    docs_with_id = [
        (doc_id, shingles) for doc_id, shingles in shingled_docs if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(docs_with_id, 2)
        if shingles_a
        and 100 * len(shingles_a & shingles_b) >= 85 * len(shingles_a | shingles_b)
    ]
    component_by_id = reference_connected_components(dict(docs_with_id), edges)
    return Counter(
        (n, len(shingles), component_by_id.get(n), component_by_id.get(n) == n)
        for n, shingles in shingled_docs
    )


def test_groups_match_brute_force_on_edge_cases(spark):
    base_text = prose(1, 90)
    edit_chain = [prose(2, 70)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 1))
    distinct_words = [f"w{n}" for n in range(22)]
    texts = [
        *(replace_random_words(base_text, n, 1 + n % 3) for n in range(60)),
        *reversed(edit_chain),
        *[prose(3, 40)] * 50,
        *(f"{prose(4, 60)} {prose(100 + n, 8)}" for n in range(30)),
        " ".join(distinct_words),
        " ".join(distinct_words[:19]),
        " ".join(distinct_words[4:]),
        prose(5, 20_000),
        replace_random_words(prose(5, 20_000), 0, 200),
        *[None, "", " \n", " \n", "A  b", "a\tB", "a", "É x", "é x", "a\xa0b"],
    ]
    rows = [
        *enumerate(texts, 10),
        (None, base_text),
        (11, texts[1]),
        (1, prose(6, 30)),
        (1, "a"),
    ]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), STRICT_SIMILARITY, block_weight=8
    )
    assert Counter(collect_rows(groups_df)) == brute_force_duplicates(rows)


def test_job_matches_brute_force(spark, small):
    rows = collect_rows(
        pq.read_table(f"{small}/documents.parquet", columns=["doc_id", "text"])
    )
    assert Counter(
        collect_rows(text_duplicates(spark, small))
    ) == brute_force_duplicates(rows)


def test_deduplication_keeps_one_row_per_group(spark):
    text = prose(1, 200)
    rows = [
        (2, text),
        (2, text),
        (3, replace_random_words(text, 1, 2)),
        (4, replace_random_words(text, 2, 30)),
        (5, None),
    ]
    input_df = make_documents_df(spark, [*rows, (6, None), (None, text)])
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [
        (2,),
        (4,),
        (5,),
        (6,),
        (None,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_jaccard_estimates_are_unbiased_with_binomial_variance():
    texts = [
        text
        for n in range(300)
        for text in (prose(n, 300), replace_random_words(prose(n, 300), n, 8))
    ]
    pairs = [
        (reference_shingles(a), reference_shingles(b))
        for a, b in zip(texts[::2], texts[1::2])
    ]
    exact_jaccard = np.array([len(a & b) / len(a | b) for a, b in pairs])
    signatures, _ = STRICT_SIMILARITY.sketch(
        STRICT_SIMILARITY.shingle_sets(pa.array(texts))
    )
    errors = (signatures[::2] == signatures[1::2]).mean(axis=1) - exact_jaccard
    assert abs(errors.mean()) < 0.005
    assert errors.std() == pytest.approx(np.sqrt(0.85 * 0.15 / 256), rel=0.15)


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs_early():
    rng = np.random.default_rng(0)
    min_matches = STRICT_SIMILARITY.least_agreements()
    similar_matches, dissimilar_matches = (
        rng.binomial(32, s, (200_000, 8)).cumsum(axis=1) for s in (0.85, 0.4)
    )
    assert (similar_matches < min_matches).any(axis=1).mean() < 1e-4
    assert (dissimilar_matches < min_matches)[:, :2].any(axis=1).mean() > 0.99


def test_rejects_too_few_hashes_for_threshold():
    with pytest.raises(ValueError, match="too few"):
        Similarity(threshold=0.05, hashes=32)
