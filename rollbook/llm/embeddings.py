"""Find near-duplicate vectors with Euclidean p-stable LSH (Datar et al., 2004).

For unit vectors, a cosine similarity of at least c means a distance of at most sqrt(2 - 2c). Each
hash table quantizes several Gaussian projections into intervals, and vectors that match on all of
them share a bucket. Cosine similarity is then computed within buckets, in double precision.

Bucket skew is mitigated in three ways. Identical vectors are deduplicated. Vectors that share
oversized buckets across tables form a *dense cluster* (the ``crowd`` column), and are compared with
each other only once. Cluster members within half the threshold angle of the same centre form a
*clique*: every pair is linked by the triangle inequality, so links are counted without comparisons.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from rollbook.llm.arrays import list_array, hash_table_keys
from rollbook.llm.linking import (
    BLOCK_WEIGHT,
    components,
    drop_singleton_groups,
    into_tiles,
    map_tiles,
    merge_labels,
    tile_pairs,
)
from rollbook.operators.skew import join_aggregates
from rollbook.sources.scratch import materialize, materialized

# Interval width, as a multiple of the Euclidean distance at the similarity threshold.
_BUCKET_WIDTH = 5.0
_GRID = 2.0**20
_ROWS_PER_PROJECTION = 1024
_CLIQUE_MARGIN = 1e-9
_VECTOR_KEY = ["variant", "digest"]


@dataclass(frozen=True)
class CosineHashing:
    """Locality-sensitive hashing (LSH) settings for the similarity threshold and target recall.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to be linked.
        miss_probability: Probability that a pair exactly at the threshold shares no bucket.
            Determines the number of tables. More similar pairs are missed far less often.
        projections: Minimum number of projections per table. Each additional one cuts the collision
            probability of unrelated vectors to a quarter and requires about 20% more tables.
    """

    threshold: float = 0.98
    miss_probability: float = 1e-5
    projections: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")

    def sized_for(self, vectors: int) -> "CosineHashing":
        """Return a copy with enough projections for the given number of vectors.

        On average, each vector then collides with fewer than one unrelated vector per table.
        """
        min_projections = math.log(max(vectors, 1)) / -math.log(
            self._agreement(cosine=0)
        )
        return replace(
            self, projections=max(self.projections, math.ceil(min_projections) + 2)
        )

    def tables(self) -> int:
        """Return the number of hash tables needed to stay within the miss probability."""
        collision_probability = self._agreement(self.threshold) ** self.projections
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-collision_probability)
        )

    def _agreement(self, cosine: float) -> float:
        """Return the collision probability of one projection at the given cosine similarity."""
        ratio = _BUCKET_WIDTH * math.sqrt((1 - self.threshold) / (1 - cosine))
        boundary_probability = (
            math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
        )
        return math.erf(ratio / math.sqrt(2)) - boundary_probability

    def buckets(self, unit_vectors: np.ndarray, scopes: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket key in every table. Different scopes share no buckets.

        Vectors and projection directions are quantized so that their dot products are exact. This
        makes bucket assignment deterministic across batches and machines.
        """
        num_projections = self.tables() * self.projections
        rng = np.random.default_rng(self.seed)
        offsets = rng.random(num_projections)
        width = _BUCKET_WIDTH * math.sqrt(2 - 2 * self.threshold)
        directions = np.round(
            rng.standard_normal((unit_vectors.shape[1], num_projections)) * _GRID
        )
        projected = np.round(unit_vectors * _GRID) @ directions
        projected *= 1 / (width * _GRID**2)
        projected += offsets
        bins = np.floor(projected, out=projected).astype(np.int64)
        return (
            hash_table_keys(bins.reshape(len(unit_vectors), -1, self.projections))
            ^ scopes[:, None]
        )


@materialized
def near_duplicate_vectors(
    vectors: DataFrame,
    within: str | None = None,
    hashing: CosineHashing = CosineHashing(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Link (``vec_id``, ``embedding``) rows whose cosine similarity meets the threshold.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Rows with a null id are not linked either; they have no component and are kept. Vectors of
    different dimensions never link. Every row counts as a vector, so duplicate rows link with each
    other, and rows with the same id belong to the same component. Other columns are ignored.

    Args:
        within: Column whose values must be equal and non-null for two rows to link.
        block_weight: Number of vectors from one bucket that a task compares at once. Does not
            affect the result.

    Returns:
        One row per input row, with ``vec_id``, ``n_links`` (number of other rows linked directly),
        ``component_id`` (minimum id in the connected component) and ``kept`` (whether that is the
        row's own id).
    """
    keyed_df = _with_vector_key(vectors, within)
    distinct_df = materialize(
        keyed_df.dropna(subset="variant")
        .groupBy(*_VECTOR_KEY, "scope", "vector")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    hashing = hashing.sized_for(distinct_df.count())
    candidates_df = materialize(
        drop_singleton_groups(_with_buckets(distinct_df, hashing))
    )
    candidates_df = materialize(
        _with_dense_clusters(candidates_df, hashing, block_weight)
    )
    pairwise_links_df = materialize(
        _pairwise_links(candidates_df, hashing, block_weight)
    )
    links_df = pairwise_links_df.unionByName(materialize(_clique_links(candidates_df)))
    link_counts_df = links_df.groupBy(_VECTOR_KEY).agg(F.sum("links").alias("links"))
    vector_stats_df = distinct_df.drop("scope", "vector").join(
        link_counts_df, _VECTOR_KEY, "left"
    )
    keyed_df = materialize(
        join_aggregates(
            keyed_df.select("vec_id", *_VECTOR_KEY),
            vector_stats_df,
            _VECTOR_KEY,
            "left",
        )
    )
    edges_df = (
        links_df.select("src", "dst")
        .union(keyed_df.select("vec_id", "node"))
        .distinct()
    )
    components_df = components(edges_df).withColumnRenamed("node", "vec_id")
    component_id = coalesce("component", "vec_id")
    return keyed_df.join(components_df, "vec_id", "left").select(
        "vec_id",
        expr("coalesce(copies - 1, 0) + coalesce(links, 0)").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _with_vector_key(vectors: DataFrame, within: str | None) -> DataFrame:
    """Add ``scope`` and the 128-bit hash `_VECTOR_KEY`; ``variant`` is null for invalid rows."""
    label = col(within) if within else lit(0)
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    has_id_and_label = col("vec_id").isNotNull() & label.isNotNull()
    is_valid = has_id_and_label & is_finite & exists(vector, lambda x: x != 0)
    return vectors.select(
        col("vec_id").cast("bigint"),
        when(is_valid, xxhash64(label, vector)).alias("variant"),
        xxhash64(lit(1), label, vector).alias("digest"),
        xxhash64(label, array_size(vector)).alias("scope"),
        vector.alias("vector"),
    )


def _with_buckets(distinct_df: DataFrame, hashing: CosineHashing) -> DataFrame:
    @arrow_udf("array<bigint>")
    def compute_buckets(vectors: pa.Array, scopes: pa.Array) -> pa.Array:
        keys = np.empty((len(vectors), hashing.tables()), np.int64)
        for start in range(0, len(vectors), _ROWS_PER_PROJECTION):
            chunk = slice(start, start + _ROWS_PER_PROJECTION)
            keys[chunk] = hashing.buckets(
                _normalize_vectors(vectors[chunk]), scopes[chunk].to_numpy()
            )
        return list_array(keys.ravel(), keys.shape[1] * np.arange(len(keys) + 1))

    return distinct_df.withColumn("groups", compute_buckets("vector", "scope"))


def _with_dense_clusters(
    candidates_df: DataFrame, hashing: CosineHashing, block_weight: int
) -> DataFrame:
    """Add each vector's dense cluster id (``crowd``) and clique id (``clique``).

    Vectors outside a cluster get a null cluster id; those outside a clique get a unique clique id.
    The cluster id is the minimum ``variant`` across a vector's oversized buckets. A vector's centre
    is the vector with the minimum ``variant`` in its largest bucket.
    """
    members_df = candidates_df.select("variant", explode("groups").alias("group"))
    buckets_df = members_df.groupBy("group").agg(
        count("*").alias("n"), F.min("variant").alias("least")
    )
    oversized_buckets_df = materialize(buckets_df.filter(col("n") > block_weight / 8))
    clusters_df = (
        members_df.join(oversized_buckets_df, "group")
        .groupBy("variant")
        .agg(
            F.min("least").alias("crowd"),
            F.max(struct("n", "least")).least.alias("centre"),
        )
        .join(
            candidates_df.selectExpr("variant AS centre", "vector AS central"), "centre"
        )
    )
    clique_threshold = math.cos(math.acos(hashing.threshold) / 2) + _CLIQUE_MARGIN
    is_near_centre = (
        _cosine_similarity(col("vector"), coalesce("central", "vector"))
        >= clique_threshold
    )
    clique_id = when(isnotnull("crowd") & is_near_centre, xxhash64("crowd", "centre"))
    return (
        candidates_df.join(clusters_df, "variant", "left")
        .withColumn("clique", coalesce(clique_id, "variant"))
        .drop("centre", "central")
    )


def _clique_links(candidates_df: DataFrame) -> DataFrame:
    """Return each member's ``links`` count within its clique and an edge to its minimum node."""
    cliques_df = candidates_df.groupBy("clique").agg(
        F.sum("copies").alias("size"), F.min("node").alias("dst")
    )
    members_df = join_aggregates(candidates_df, cliques_df, "clique").filter(
        "size > copies"
    )
    return members_df.selectExpr(
        *_VECTOR_KEY, "size - copies AS links", "node AS src", "dst"
    )


def _pairwise_links(
    candidates_df: DataFrame, hashing: CosineHashing, block_weight: int
) -> DataFrame:
    """Return link counts and edges for the pairs not covered by `_clique_links`.

    Pairs in the same dense cluster are compared there; all others are compared within buckets.
    """
    bucket_members_df = candidates_df.withColumn("group", explode("groups")).withColumn(
        "known", coalesce("crowd", "variant")
    )
    cluster_members_df = candidates_df.dropna(subset="crowd").selectExpr(
        "*", "crowd group", "clique known"
    )
    members_df = bucket_members_df.unionByName(cluster_members_df).drop(
        "groups", "crowd", "clique"
    )
    return map_tiles(
        into_tiles(members_df, block_weight),
        lambda *args: _compare_tiles(*args, hashing),
        "variant bigint, digest bigint, links bigint, src bigint, dst bigint",
        weight_at_once=BLOCK_WEIGHT,
    )


def _compare_tiles(
    rows: pa.Table, tiles: np.ndarray, hashing: CosineHashing
) -> pa.RecordBatch:
    """Return each linked row's link count in these tiles and an edge to its local component.

    A pair may collide in several hash tables. It is counted only in the first of them.
    """
    unit_vectors = _normalize_vectors(rows["vector"].combine_chunks())
    subgroup_ids, copies, scope = (
        rows[name].to_numpy() for name in ("known", "copies", "scope")
    )
    buckets = hashing.buckets(unit_vectors, scope)
    is_current_bucket = buckets == rows["group"].to_numpy()[:, None]
    in_bucket = is_current_bucket.any(axis=1)
    table_index = is_current_bucket.argmax(axis=1)
    is_match = (unit_vectors @ unit_vectors.T >= hashing.threshold) & (
        scope == scope[:, None]
    )
    is_match &= subgroup_ids != subgroup_ids[:, None]
    labels = np.arange(len(rows))
    link_counts = np.zeros(len(rows), np.int64)
    for pairs in tile_pairs(rows, tiles):
        left, right = np.compress(is_match[pairs], pairs, axis=1)
        bucket_pairs = np.flatnonzero(in_bucket[left])
        left_rows = left[bucket_pairs]
        right_rows = right[bucket_pairs]
        is_duplicate = (buckets[left_rows] == buckets[right_rows]).argmax(
            axis=1
        ) < table_index[left_rows]
        left, right = np.delete([left, right], bucket_pairs[is_duplicate], axis=1)
        link_counts[left] += copies[right]
        link_counts[right] += copies[left]
        labels = merge_labels(labels, left, right)
    node_ids = rows["node"].to_numpy()
    has_links = link_counts > 0
    columns = {name: rows[name].to_numpy() for name in _VECTOR_KEY}
    columns |= {"links": link_counts, "src": node_ids, "dst": node_ids[labels]}
    return pa.record_batch(
        {name: values[has_links] for name, values in columns.items()}
    )


def _cosine_similarity(left: Column, right: Column) -> Column:
    @arrow_udf("double")
    def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            np.einsum("ij,ij->i", _normalize_vectors(left), _normalize_vectors(right))
        )

    return cosine(left, right)


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert valid vectors to a zero-padded matrix with L2-normalized rows."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    # Scale by the largest component first so that the squares do not overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
