"""Group near-duplicates as connected components, linking texts whose weighted shingle Jaccard meets a threshold.

1. Collapse exact duplicates into one node, and compute the band keys of each node's DartMinHash signature.
2. Choose the most central member of each LSH bucket as its pivot. Verify the other members against the pivot only, so
   a bucket of n members costs n comparisons, and compute connected components over the verified edges.
3. A bucket is resolved if all its non-pivot members are now in one component. Members of unresolved buckets may still
   match each other, so an exact search finds those edges, skipping pairs within the same component.

Bucket sizes are not capped and every edge is verified on the full texts. A match is missed only if no band collides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from voltwarden.functions.columns import alias_columns
from voltwarden.llm.batches import (
    to_list_array,
    to_struct_array,
    map_slices,
    sanitize_text,
)
from voltwarden.llm.dart_minhash import compute_band_keys, compute_signatures
from voltwarden.llm.exact_links import (
    SimilarityRule,
    find_cross_component_links,
    verify_pairs,
)
from voltwarden.operators.components import connected_components
from voltwarden.operators.skew import skew_aware_join, salted_join
from voltwarden.session import materialize


@dataclass(frozen=True)
class NearDuplicateSettings(SimilarityRule):
    """Similarity and LSH settings. With the defaults, a pair at the threshold is missed with probability 3e-6."""

    bands: int = 32
    rows_per_band: int = 5

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity share no LSH bucket."""
        return (1 - similarity**self.rows_per_band) ** self.bands


def find_duplicate_groups(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return ``doc_id``, ``group_id`` (the group's minimum id), ``group_size`` and ``kept`` for each document.

    Exactly one document per group is kept: the one with the smallest id, nulls last. Rows with the same id and text
    count as one document. Null, empty and blank texts are duplicates of each other. Empty input returns no rows.
    """
    return _group(docs, settings).select("doc_id", "group_id", "group_size", "kept")


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return one unchanged row per duplicate group. If the kept document has several rows, the choice is arbitrary."""
    duplicate_flags = materialize(
        _group(docs, settings)
        .filter("NOT kept OR n_rows > 1")
        .select("identity", "kept")
    )
    keyed_docs = docs.select(struct("*").alias("doc"), _document_key())
    deduplicated = skew_aware_join(keyed_docs, duplicate_flags, ["identity"], "anti")
    if not duplicate_flags.filter("kept").isEmpty():
        duplicate_rows = skew_aware_join(
            keyed_docs, duplicate_flags.filter("kept"), ["identity"], "semi"
        )
        deduplicated = deduplicated.unionByName(
            duplicate_rows.dropDuplicates(["identity"])
        )
    return deduplicated.select("doc.*")


def _document_key() -> Column:
    """Build the document key: a struct that makes joins null-safe and sorts the preferred document first."""
    digest = unhex(sha2(sanitize_text("text"), 256))
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", digest.alias("digest")
    ).alias("identity")


def _group(docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    docs = docs.select(_document_key(), sanitize_text("text").alias("text"))
    row_counts = materialize(docs.groupBy("identity").agg(count("*").alias("n_rows")))
    nodes = _build_signature_nodes(docs, settings)
    roots = _find_components(docs, nodes, settings)

    digest_roots = _with_root(nodes.select("node", "identity.digest"), roots).drop(
        "node"
    )
    members = materialize(
        salted_join(
            row_counts.select("*", "identity.digest"), digest_roots, ["digest"]
        ).drop("digest")
    )
    groups = members.groupBy("root").agg(
        *alias_columns(leader=F.min("identity"), group_size=count("*"))
    )
    members = skew_aware_join(members, groups.filter("group_size > 1"), ["root"])
    canonical_key = coalesce("leader", "identity")
    size = coalesce("group_size", lit(1))
    group_columns = alias_columns(
        group_id=canonical_key["doc_id"],
        group_size=size,
        kept=canonical_key == col("identity"),
    )
    return members.select("identity", "identity.doc_id", "n_rows", *group_columns)


def _build_signature_nodes(
    docs: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return one ``node`` id per distinct text, with its ``weight``, ``buckets`` and a representative document key."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = settings.sets(texts)
        keys = compute_band_keys(
            compute_signatures(shingle_sets, settings.bands * settings.rows_per_band),
            settings.rows_per_band,
        )
        return to_struct_array(
            weight=shingle_sets.totals(),
            buckets=to_list_array(keys.ravel(), np.full(len(keys), settings.bands)),
        )

    sketch = map_slices(
        compute_sketches,
        "weight double, buckets array<long>",
        col("text"),
        max_items=1 << 18,
    )
    distinct_texts = docs.select("identity", sketch.alias("sketch")).groupBy(
        "identity.digest"
    )
    distinct_texts = distinct_texts.agg(
        *alias_columns(identity=F.min("identity"), sketch=first("sketch"))
    )
    return materialize(
        distinct_texts.select(
            monotonically_increasing_id().alias("node"), "identity", "sketch.*"
        )
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the component ``root`` of every ``node`` that is connected to a node with a smaller id."""
    members = _get_bucket_members(nodes)
    candidate_nodes = nodes.join(members.select("node").distinct(), "node").select(
        "identity", "node", "weight"
    )
    texts = materialize(
        skew_aware_join(docs, candidate_nodes, ["identity"], "inner")
        .drop("identity")
        .dropDuplicates(["node"])
    )

    non_pivots = members.filter("node <> pivot")
    candidate_pairs = non_pivots.filter(
        settings.allows("weight", "pivot_weight")
    ).select("node", col("pivot").alias("other"))
    roots = connected_components(
        verify_pairs(candidate_pairs, texts, settings), "node", "other"
    )

    non_pivots = materialize(_with_root(non_pivots.select("bucket", "node"), roots))
    unresolved_buckets = (
        non_pivots.groupBy("bucket")
        .agg((F.min("root") != F.max("root")).alias("mixed"))
        .filter("mixed")
    )
    unresolved_nodes = (
        skew_aware_join(
            non_pivots, unresolved_buckets.select("bucket"), ["bucket"], "semi"
        )
        .select("node", "root")
        .distinct()
    )
    unresolved_nodes = materialize(
        skew_aware_join(texts, unresolved_nodes, ["node"], "inner")
    )
    if unresolved_nodes.isEmpty():
        return roots
    links = find_cross_component_links(unresolved_nodes, settings)
    return connected_components(
        links.union(roots.select("node", "root")), "node", "other"
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of each non-singleton bucket with its ``pivot``, the member with the most collisions overall.

    An original collides with more of its edited copies than any copy does, so it tends to be their common pivot.
    """
    entries = nodes.select("node", "weight", explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    members = skew_aware_join(entries, shared_buckets, ["bucket"], "inner")
    members = materialize(
        members.withColumn(
            "company", F.sum(col("size") - 1).over(Window.partitionBy("node"))
        )
    )
    pivots = members.groupBy("bucket").agg(
        F.max(struct("company", "node", "weight")).alias("best")
    )
    pivots = pivots.select(
        "bucket", *alias_columns(pivot="best.node", pivot_weight="best.weight")
    )
    return materialize(
        skew_aware_join(
            members.select("bucket", "node", "weight"), pivots, ["bucket"], "inner"
        )
    )
