"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from rollbook.llm.decontamination import drop_leaks
from rollbook.llm.frames import row_struct
from rollbook.llm.jobs import packing_plan, read_table
from rollbook.llm.language import train_language_model
from rollbook.llm.lines import remove_boilerplate
from rollbook.llm.minhash import drop_near_duplicates
from rollbook.sources.scratch import materialize

# Length in characters. Shorter documents containing only shared lines are treated as boilerplate.
MIN_COPIED_DOCUMENT_LENGTH = 200


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop any document it rejects.

    Documents whose text is null or has no letters are dropped. A null ``lang`` is allowed, but if
    no document is labelled, there are no known languages and the result is empty.
    """
    return docs.filter(~train_language_model(docs).predict("text").rejected)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified text. Documents with no lines removed are unchanged, as
    are long documents made up entirely of shared lines, which the next stage deduplicates.
    """
    metadata = (
        row_struct(docs).withField("text", lit(None).cast("string")).alias("others")
    )
    texts = docs.select(metadata, "doc_id", "source", "text")
    cleaned = remove_boilerplate(texts, spare_copies_from=MIN_COPIED_DOCUMENT_LENGTH)
    is_modified = col("n_removed") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("others.n_chars"))
    row = col("others").withField("text", col("text")).withField("n_chars", n_chars)
    filtered_docs = cleaned.filter(~is_modified | col("text").rlike(r"\S"))
    return filtered_docs.select(row.alias("row")).select("row.*")


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (five-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or fuzzy match for an item in the ``benchmark`` table."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into 1,024-token sequences."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", drop_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
