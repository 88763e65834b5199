"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "xa": "ka ri to mu sa ne ki ro".split(),
    "xb": "sch ung ei ber ö lich en tz".split(),
    "xc": "eau oi qué lè ment ç on ai".split(),
}
# Names that collide with the operators' intermediate and output columns.
COLLIDING_COLUMNS = (
    "row node group size start part line lines removed site score variant draw row_key id_hash "
    "component kept ticket pool position _origin"
).split() + ["a.b"]


def prose(seed: int, words: int, lang: str = "xa") -> str:
    """Generate text in a synthetic language, with two to four syllables per word."""
    rng = random.Random(f"{lang}{seed}")
    syllable_counts = rng.choices([2, 3, 4], k=words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=count)) for count in syllable_counts
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with unique placeholders."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) tuples and add the colliding columns.

    Short tuples are padded with nulls.
    """
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    df = spark.createDataFrame(table).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    return with_colliding_columns(df).coalesce(2)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in `COLLIDING_COLUMNS`."""
    return df.withColumns({name: lit(f"my {name}") for name in COLLIDING_COLUMNS})


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest id in its component by merging sets one edge at a time."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
