"""Test benchmark leak detection on injected copies, and alignment against reference Smith-Waterman."""

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.decontamination import (
    LeakRule,
    align,
    drop_leaks,
    find_leaks,
    flag_leaks,
)
from rollbook.llm.jobs import benchmark_leaks
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    prose,
    with_colliding_columns,
)
from tests.support import collect_rows, collect_sorted_rows

ITEMS = [(n, prose(n, 16 + 4 * n, "xb")) for n in range(8)]


def make_benchmark_df(spark, items):
    return with_colliding_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


def reference_score(item: list, passage: list) -> int:
    best_score = 0
    previous_row = [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            diagonal_score = previous_row[j] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal_score, previous_row[j + 1] - 1, row[j] - 1))
        best_score = max(best_score, *row)
        previous_row = row
    return best_score


@settings(max_examples=300, deadline=None)
@given(*[st.lists(st.integers(0, 3), max_size=25)] * 2)
def test_alignment_matches_reference_score(item, passage):
    score, begin, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[begin:end])
    )


def test_find_leaks_matches_brute_force_on_edited_copies(spark):
    rows = [
        (
            n,
            f"{prose(n, 30)} {replace_random_words(ITEMS[n % 8][1], n, n // 8)} {prose(n + 99, 30, 'xb')}",
        )
        for n in range(56)
    ]
    scores = (
        (
            doc_id,
            item_id,
            reference_score(item.split(), text.split()),
            len(item.split()),
        )
        for doc_id, text in rows
        for item_id, item in ITEMS
    )
    expected = [
        candidate[:3]
        for candidate in scores
        if candidate[2] >= LeakRule().least_scores(candidate[3])
    ]
    leaks = find_leaks(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, ITEMS),
        panel_bytes=1200,
    )
    assert collect_sorted_rows(leaks.select("doc_id", "item_id", "score")) == expected
    assert len(expected) > 50


def test_flags_and_drops_injected_leaks_in_edge_case_rows(spark):
    item, long_item = ITEMS[1][1], ITEMS[7][1].split()
    reformatted_item = item.upper().replace(" ", " — ", 3).replace(" ", ",\n", 2)
    rows = [
        (1, f"é {prose(1, 200_000)} “{reformatted_item}” {prose(2, 9)}"),
        (2, f"{prose(3, 9)} {' '.join(long_item[10:23])}"),
        (3, f"{prose(3, 9)} {' '.join(long_item[10:17])}"),
        (4, None),
        (5, ""),
        (6, item),
        (6, "same id, but clean"),
        (None, item),
        (7, "so what is two plus two, yes"),
    ]
    items = [
        *ITEMS,
        (50, item),
        (51, None),
        (52, ""),
        (53, "yes"),
        (None, "What is two plus two?"),
    ]
    input_df = make_documents_df(spark, rows)
    flags = collect_sorted_rows(flag_leaks(input_df, make_benchmark_df(spark, items)))
    assert [flag[:4] for flag in flags] == [
        (1, True, 1, 1),
        (2, True, 1, 7),
        *((n, False, 0, None) for n in (3, 4, 5, 6)),
        (6, True, 1, 1),
        (7, True, 1, None),
        (None, True, 1, 1),
    ]
    *_, similarity, begin, end = flags[0]
    assert similarity == 1 and rows[0][1][begin:end] == reformatted_item
    clean_df = drop_leaks(input_df, make_benchmark_df(spark, items))
    assert clean_df.columns == input_df.columns
    assert collect_sorted_rows(clean_df.select("doc_id")) == [(3,), (4,), (5,), (6,)]


def test_finds_item_containing_high_frequency_words(spark):
    template = "which of the following best"
    items = [(n, f"{template} {prose(n, 15, 'xb')}") for n in range(100)]
    rows = [
        (n, f"{prose(n, 20)} {items[7][1] if n % 2 else template}") for n in range(200)
    ]
    leaks = find_leaks(make_documents_df(spark, rows), make_benchmark_df(spark, items))
    assert collect_sorted_rows(leaks.select("doc_id", "item_id")) == [
        (n, 7) for n in range(1, 200, 2)
    ]


def test_finds_edited_item_in_text_without_spaces(spark):
    item = "太阳系中哪一颗行星的体积最大并且卫星最多"
    rows = [
        (1, f"今天老师问我们{item.replace('并且', '而且')}大家都不知道"),
        (2, "今天老师问我们"),
    ]
    leaks = find_leaks(
        make_documents_df(spark, rows), make_benchmark_df(spark, [(1, item)])
    )
    assert collect_rows(leaks.select("doc_id", "begin", "end")) == [
        (1, 7, 7 + len(item))
    ]


def test_empty_tables(spark):
    assert (
        flag_leaks(
            make_documents_df(spark, []), make_benchmark_df(spark, ITEMS)
        ).count()
        == 0
    )
    for items in ([], [(1, "?")]):
        assert (
            drop_leaks(
                make_documents_df(spark, [(1, "a b c")]),
                make_benchmark_df(spark, items),
            ).count()
            == 1
        )


def test_job_flags_exactly_the_documents_containing_a_benchmark_item(spark, medium):
    texts, items = (
        [
            (row[0], " ".join(row[1].split()))
            for row in collect_rows(pq.read_table(f"{medium}/{name}"))
        ]
        for name in ("documents.parquet", "benchmark.parquet")
    )
    expected = [
        (doc_id,) for doc_id, text in texts if any(item in text for _, item in items)
    ]
    flagged = benchmark_leaks(spark, medium).filter("contaminated").select("doc_id")
    assert expected and collect_sorted_rows(flagged) == expected
