"""Tests for language identification, including held-out accuracy and calibration."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, explode, split

from rollbook.llm.jobs import document_languages
from rollbook.llm.language import train_language_model
from tests.llm.corpus import SYLLABLES, make_documents_df, prose

TRAINING_ROWS = [(n, prose(n, 60, lang), lang) for lang in SYLLABLES for n in range(40)]
INVALID_ROWS = [
    (None, None, "xa"),
    (1, prose(1, 9), None),
    (2, "", "xb"),
    (3, "123", "digits"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_documents_df(spark, TRAINING_ROWS + INVALID_ROWS + TRAINING_ROWS[:5])
    )


def collect_predictions(spark, model, texts, **options):
    predictions_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.predict("text", **options)
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


def test_identifies_language_of_unseen_texts(spark, model):
    cases = [
        (prose(n, 4, lang).title(), lang) for lang in SYLLABLES for n in range(100, 130)
    ]
    predictions = collect_predictions(spark, model, [text for text, _ in cases])
    assert [(p.lang, p.rejected) for p in predictions] == [
        (lang, False) for _, lang in cases
    ]


def test_prediction_uses_full_text(spark, model):
    [prediction] = collect_predictions(
        spark, model, [f"{prose(0, 5_000, 'xa')} {prose(0, 300_000, 'xb')}"]
    )
    assert prediction.lang == "xb"


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_predictions(
        spark, model, [None, "", " \n", "12 + 3 = 15 €", "́"]
    )
    assert set(predictions) == {("und", 0.0, True)}


def test_unseen_script_is_rejected_but_assigned_a_known_language(spark, model):
    [prediction] = collect_predictions(
        spark, model, ["совсем другой язык, которого модель не знает"]
    )
    assert prediction.rejected and prediction.lang in SYLLABLES


def test_training_is_independent_of_row_order_and_partitioning(spark, model):
    rows = (TRAINING_ROWS + INVALID_ROWS + TRAINING_ROWS[:5])[::-1]
    retrained_model = train_language_model(
        make_documents_df(spark, rows).repartition(3)
    )
    assert np.array_equal(retrained_model.logits, model.logits)


def test_learns_all_languages_from_heavily_duplicated_texts(spark):
    duplicate_rows = [
        (n, prose(0, 60, lang), lang) for lang in SYLLABLES for n in range(1000)
    ]
    model = train_language_model(
        make_documents_df(spark, duplicate_rows), sample_documents=6
    )
    assert model.languages == tuple(SYLLABLES)


def test_empty_training_set_yields_undetermined_predictions(spark):
    untrained_model = train_language_model(make_documents_df(spark, []))
    assert collect_predictions(spark, untrained_model, ["words"]) == [
        ("und", 0.0, True)
    ]
    assert collect_predictions(spark, untrained_model, []) == []


def test_single_word_scores_are_calibrated(spark, medium):
    corpus_df = spark.read.parquet(f"{medium}/documents.parquet")
    model = train_language_model(corpus_df.filter("doc_id < 800"))
    words_df = corpus_df.filter("doc_id >= 800").select(
        "lang", explode(split("text", " ")).alias("w")
    )
    predictions_df = words_df.select(
        "lang", model.predict("w", min_confidence=0.9).alias("found")
    )
    is_correct = (col("lang") == col("found.lang")).cast("int")
    grouped_by_rejected = predictions_df.filter("found.lang <> 'und'").groupBy(
        "found.rejected"
    )
    (_, *accepted), (_, *rejected) = sorted(
        grouped_by_rejected.agg(avg("found.score"), avg(is_correct)).collect()
    )
    assert accepted[1] > 0.97 and accepted[0] == pytest.approx(accepted[1], abs=0.02)
    assert rejected[1] < 0.9 and rejected[0] == pytest.approx(rejected[1], abs=0.12)


def test_job_accuracy_on_held_out_documents(spark, small):
    ground_truth_df = spark.read.parquet(f"{small}/documents.parquet")
    held_out_rows = (
        document_languages(spark, small)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
        .collect()
    )
    assert len(held_out_rows) > 20
    assert (
        np.mean(
            [row.lang == row.lang_pred and not row.rejected for row in held_out_rows]
        )
        > 0.97
    )
