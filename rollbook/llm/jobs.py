"""Jobs that run each corpus operator on Parquet tables and return compact per-row results."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    md5,
    octet_length,
    unhex,
)

from rollbook.llm.decontamination import flag_leaks
from rollbook.llm.embeddings import near_duplicate_vectors
from rollbook.llm.extraction import train_content_model
from rollbook.llm.language import train_language_model
from rollbook.llm.lines import remove_boilerplate
from rollbook.llm.minhash import Similarity, near_duplicate_groups
from rollbook.llm.packing import split_into_pieces, pack_pieces
from rollbook.llm.quality import train_quality_model
from rollbook.llm.sharding import assign_shards
from rollbook.llm.token_files import ids_as_bytes, read_token_files, write_token_files
from rollbook.llm.tokenizing import Encoder, tokenizer_file
from rollbook.session import apply_scale_settings
from rollbook.sources.filesystem import TemporaryFolder
from rollbook.sources.scratch import get_checkpoint_dir

DOCUMENTS_WITHOUT_BOILERPLATE_SQL = (
    files(__package__).joinpath("documents_without_boilerplate.sql").read_text()
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    apply_scale_settings(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, or null if the id is null."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model fitted to the training split."""
    documents_df = read_table(spark, data_dir, "documents")
    model = train_language_model(documents_df.filter(~is_held_out()))
    return documents_df.select("doc_id", model.predict("text").alias("found")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.rejected",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with the same label and a cosine similarity of 0.98 or more."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), within="label"
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from every document."""
    cleaned_df = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned_df.select("doc_id", "text", "n_lines", "n_removed")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens; see `packing_plan`."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def packing_plan(
    documents_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign document pieces to sequences, replacing their byte-level token ids with a checksum."""
    path = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    pieces_df = split_into_pieces(
        documents_df, Encoder.load(documents_df.sparkSession, path, end_id=2)
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document with a quality model fitted to the training split's labels."""
    documents_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out())
    score = train_quality_model(documents_df, labels_df).score("text")
    scored_df = documents_df.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 40
) -> DataFrame:
    """Split documents into shards of roughly equal byte size, keeping identical texts together.

    A document's size is its text length in bytes (0 if null) plus 16 bytes of record overhead.
    Texts are ordered by digest, which also mixes the sources within each shard.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    records_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("bigint") + 16).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        unhex(md5(text_bytes)).alias("digest"),
    )
    sharded_df = assign_shards(
        records_df, num_shards, col("size"), col("digest"), col("doc_id")
    )
    # Adding a shard recomputes all size-balanced boundaries, so no row has a fixed `grown_shard`.
    strategy_expr = "'bytes' AS law"
    grown_shard_expr = "int(NULL) AS grown_shard"
    return sharded_df.selectExpr(
        "doc_id", "size", "text_crc32", strategy_expr, "shard", "slot", grown_shard_expr
    )


def page_texts(pages_df: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and main text, using a model fit on `labelled_df`."""
    text = train_content_model(labelled_df).main_text("html").alias("text")
    extracted_df = pages_df.select("page_id", "url", text)
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum.

    If `output_dir` is not set, the files are written under the shared checkpoint directory and
    removed when the application exits.
    """
    encoder = Encoder.load(
        spark, tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=1
    )
    path = (
        output_dir or f"{TemporaryFolder(spark, get_checkpoint_dir(spark)).path}/tokens"
    )
    write_token_files(read_table(spark, data_dir, "documents"), encoder, path)
    checksum = crc32(ids_as_bytes("ids")).alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose three-word shingles have a Jaccard similarity of 0.85 or more."""
    similarity = Similarity(shingle_words=3, threshold=0.85)
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), similarity)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item and report the match location."""
    documents_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_leaks(documents_df, benchmark_df)
