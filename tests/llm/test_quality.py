"""Tests for the additive model and the held-out accuracy of quality scores."""

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm.additive import fit_additive_model
from rollbook.llm.jobs import quality_scores
from rollbook.llm.quality import compute_text_metrics, train_quality_model
from tests.llm.corpus import make_documents_df, prose

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_pairwise_interaction_learns_xor_that_main_effects_cannot():
    features = np.random.default_rng(0).normal(size=(1500, 4))
    targets = ((features[:, 1] > 0) != (features[:, 3] > 0.5)).astype(float)
    baseline_model, interaction_model = (
        fit_additive_model(features[:1000], targets[:1000], n) for n in (0, 1)
    )
    accuracies = [
        ((m.chances(features[1000:]) > 0.5) == targets[1000:]).mean()
        for m in (baseline_model, interaction_model)
    ]
    assert (1, 3) in interaction_model.tables
    assert accuracies[0] < 0.75 and accuracies[1] > 0.93


def test_text_metrics_match_hand_computed_values():
    metrics = compute_text_metrics(pa.array(["Go go go | 12\nEnd.\nEnd.", None, "É"]))
    first_row = {name: values[0] for name, values in metrics.items()}
    assert first_row["log_words"] == pytest.approx(np.log(8))
    assert (first_row["upper_case"], first_row["digits"], first_row["symbols"]) == (
        3 / 23,
        2 / 23,
        1 / 23,
    )
    assert (
        first_row["echoed_words"]
        == first_row["repeated_words"]
        == first_row["unlettered_words"]
        == 2 / 7
    )
    assert (first_row["repeated_lines"], first_row["finished_lines"]) == (1 / 3, 2 / 3)
    assert metrics["upper_case"][2] == 1
    assert all(np.isfinite(values).all() for values in metrics.values())


def test_training_and_scoring_handle_edge_cases(spark):
    def make_junk_text(seed: int, word_count: int) -> str:
        return prose(seed, word_count).upper().replace(" ", "!! ")

    rows = [(n, (prose if n % 2 else make_junk_text)(n, 20 + n)) for n in range(40)]
    rows += [(40, None), (41, ""), (None, "no id"), rows[0]]
    labels = [(n, n % 2) for n in range(42)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    model = train_quality_model(
        make_documents_df(spark, rows), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    texts = [prose(77, 50), f"{prose(78, 300)} {make_junk_text(0, 150_000)}", None, ""]
    scored_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.score("text")
    )
    good_score, junk_score, null_score, empty_score = (
        score for _, score in sorted(scored_df.collect())
    )
    assert good_score > 0.8 and junk_score < 0.2 and 0 < null_score == empty_score < 1
    assert ("upper_case",) in model.terms()


def test_score_defaults_to_one_half_without_labels(spark):
    model = train_quality_model(
        make_documents_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert (
        make_documents_df(spark, [(1, "text")]).select(model.score("text")).first()[0]
        == 0.5
    )
    assert make_documents_df(spark, []).select(model.score("text")).collect() == []


def test_job_accuracy_on_held_out_documents(spark, medium):
    labels_df = spark.read.parquet(f"{medium}/labels.parquet")
    held_out_rows = (
        quality_scores(spark, medium)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    for quality in (0, 1):
        is_correct = [
            row.predicted == quality for row in held_out_rows if row.quality == quality
        ]
        assert np.mean(is_correct) > 0.9
