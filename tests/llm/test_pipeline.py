"""End-to-end pipeline tests on a corpus with synthetic cases targeting each stage."""

import pytest

import corpus_pipeline
from tests.llm.corpus import make_documents_df, replace_random_words, prose

BENCHMARK_ITEM = prose(0, 30, "xb")
CLEAN_DOCUMENTS = [
    (n, prose(n, 120, lang), lang, f"s{n % 6}")
    for n, lang in enumerate(["xa", "xb"] * 15, 1)
]


@pytest.fixture
def tables(spark, tmp_path):
    def write_tables(rows) -> str:
        make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
        benchmark_df = spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_tables


def test_each_stage_removes_expected_documents(spark, tables):
    rows = [
        (n, f"kari tomu\n{text}", lang, source)
        for n, text, lang, source in CLEAN_DOCUMENTS
    ]
    rows += [
        (100, None, "xa"),
        (101, "", "xa"),
        (102, "1 2 3", "xa"),
        (103, "совсем другой язык"),
    ]
    rows += [(200, "kari tomu\n", "xa", "s0")]
    rows += [
        (300, CLEAN_DOCUMENTS[0][1], "xa"),
        (301, replace_random_words(CLEAN_DOCUMENTS[1][1], 0, 1), "xb"),
        rows[4],
    ]
    rows += [(310 + n, prose(310, 80), "xa", f"s{n}") for n in range(6)]
    rows += [
        (
            400,
            f"{prose(400, 60, 'xb')} {replace_random_words(BENCHMARK_ITEM, 0, 3)}",
            "xb",
        )
    ]
    rows += [(500, prose(500, 3000)), (None, prose(501, 50))]
    data_dir = tables(rows)

    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    removed_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        previous_df, docs_df = docs_df, spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.dtypes == input_df.dtypes
        removed_df = previous_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        removed_ids.append(sorted(row.doc_id for row in removed_df.collect()))
    assert removed_ids == [
        [100, 101, 102, 103],
        [200],
        [5, 300, 301, *range(311, 316)],
        [400],
    ]

    retained_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert [retained_by_id[row[0]][:5] for row in CLEAN_DOCUMENTS] == [
        (*row, len(row[1])) for row in CLEAN_DOCUMENTS
    ]
    assert retained_by_id[1]["lines"] == "my lines"
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
    assert {row.doc_id for row in pieces_df.collect()} == set(retained_by_id)


def test_empty_input_returns_no_rows(spark, tables):
    assert corpus_pipeline.run(spark, tables([])).count() == 0
