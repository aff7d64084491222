"""Exact similarity joins on texts: verify candidate pairs, and find the links that LSH banding left unresolved.

Input rows have ``node``, ``text`` and ``weight`` columns, and ``root`` identifies each row's current connected
component. A prefix filter limits the search to texts that share rare shingles. If few of them are outside the largest
component, a join generates the candidate pairs. Otherwise they are compared in blocks, without materializing the pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from voltwarden.functions.columns import alias_columns
from voltwarden.llm.batches import to_list_array, to_struct_array, map_slices
from voltwarden.llm.dart_minhash import (
    WeightedSets,
    weighted_jaccard,
    weighted_jaccard_matrix,
    build_weighted_shingles,
)
from voltwarden.operators.components import connected_components
from voltwarden.operators.skew import skew_aware_join, salted_join
from voltwarden.session import materialize

# Relative tolerance on the pruning bounds, so that rounding errors cannot drop a pair at the threshold.
EPSILON = 1e-9

# A shingle is hot if it occurs in more than this many texts outside its largest component.
MAX_VISITORS = 32

# Target total weight per block, and the minimum weight counted for each text when sizing blocks.
BLOCK_WEIGHT, LEAST_TEXT_WEIGHT = 1 << 18, 1 << 8


@dataclass(frozen=True)
class SimilarityRule:
    """Links two texts if the weighted Jaccard similarity of their shingles is at least ``threshold``."""

    threshold: float = 0.8
    shingle_words: int = 5

    def sets(self, texts: pa.Array) -> WeightedSets:
        """Return the weighted shingle set of each text."""
        return build_weighted_shingles(texts, self.shingle_words)

    def allows(self, weight: str, other_weight: str) -> Column:
        """Return a size filter that is true if texts with these weights could reach the threshold."""
        return least(weight, other_weight) >= (self.threshold - EPSILON) * greatest(
            weight, other_weight
        )


def verify_pairs(pairs: DataFrame, texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose full-text similarity meets the threshold."""

    def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(weighted_jaccard(rule.sets(left), rule.sets(right)))

    pairs = materialize(pairs.distinct())
    text_pairs = salted_join(pairs, texts.select("node", "text"), ["node"], "inner")
    text_pairs = salted_join(
        text_pairs,
        texts.select(*alias_columns(other="node", other_text="text")),
        ["other"],
        "inner",
        like=pairs,
    )
    similarity = map_slices(
        compute_similarity, "double", col("text"), col("other_text")
    )
    scored_pairs = text_pairs.select("node", "other", similarity.alias("similarity"))
    return scored_pairs.filter(col("similarity") >= rule.threshold).drop("similarity")


def find_cross_component_links(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return (``node``, ``other``) links that connect every pair of components containing similar texts."""
    candidates = _find_cross_component_candidates(_build_prefix_index(texts, rule))
    cold_candidates = candidates.filter(col("visitors") <= MAX_VISITORS)
    outside_largest = cold_candidates.filter("root <> largest").select(
        "shingle",
        *alias_columns(
            other="node", other_root="root", other_weight="weight", other_reach="reach"
        ),
    )
    pairs = skew_aware_join(
        cold_candidates, outside_largest, ["shingle"], "inner"
    ).filter("root = largest OR root < other_root")
    pairs = pairs.filter("other_weight <= reach AND weight <= other_reach").select(
        "node", "other"
    )
    links = verify_pairs(pairs, texts, rule)
    hot_candidates = candidates.filter(col("visitors") > MAX_VISITORS)
    return (
        links
        if hot_candidates.isEmpty()
        else links.union(_find_links_for_hot_shingles(hot_candidates, texts, rule))
    )


def _build_prefix_index(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Index each text by its prefix: the shingles that could be the rarest one it shares with a match.

    With shingles sorted by ascending frequency, the overlap of two texts is at most either one's suffix weight from
    that shingle on. This gives an upper bound on the weight of a matching text, stored in ``reach``.
    """

    def shingle_batch(batch: pa.Array) -> pa.Array:
        sets = rule.sets(batch)
        return to_list_array(
            to_struct_array(shingle=sets.elements.view(np.int64), part=sets.weights),
            sets.sizes,
        )

    shingles = map_slices(
        shingle_batch, "array<struct<shingle long, part double>>", col("text")
    )
    postings = texts.withColumn("shingles", shingles).select(
        "node", "root", "weight", inline("shingles")
    )
    frequencies = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    postings = skew_aware_join(postings, frequencies, ["shingle"], "inner")

    suffix_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    max_match_weight = F.sum("part").over(suffix_window) * (
        1 + 1 / rule.threshold + EPSILON
    ) - col("weight")
    postings = postings.select(
        "shingle", "node", "root", "weight", max_match_weight.alias("reach")
    )
    return materialize(postings.filter(col("reach") >= rule.threshold * col("weight")))


def _find_cross_component_candidates(prefix_index: DataFrame) -> DataFrame:
    """Return the postings that satisfy the weight bounds, for shingles that span multiple components.

    Each row includes its shingle's ``largest`` component, the number of texts outside that component (``visitors``),
    and the minimum node ID (``first``).
    """
    bound_aggs = alias_columns(
        lightest=F.min("weight"),
        furthest=F.max("reach"),
        mixed=F.min("root") != F.max("root"),
    )
    bounds = prefix_index.groupBy("shingle").agg(*bound_aggs).filter("mixed")
    candidates = skew_aware_join(prefix_index, bounds, ["shingle"], "inner").filter(
        "reach >= lightest AND weight <= furthest"
    )
    component_counts = candidates.groupBy("shingle", "root").agg(
        *alias_columns(n=count("*"), first=F.min("node"))
    )
    shingle_aggs = alias_columns(
        largest=max_by("root", "n"),
        visitors=F.sum("n") - F.max("n"),
        first=F.min("first"),
    )
    return skew_aware_join(
        candidates,
        component_counts.groupBy("shingle").agg(*shingle_aggs).filter("visitors > 0"),
        ["shingle"],
        "inner",
    )


def _find_links_for_hot_shingles(
    candidates: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Group texts that share hot shingles, split each group into blocks, and compare pairs of blocks (tiles).

    The last blocks of a group are reserved for its largest component and are not compared with each other.
    """
    groups = connected_components(candidates, "node", "first").withColumnRenamed(
        "root", "crowd"
    )
    groups = groups.union(groups.select(col("crowd").alias("node"), "crowd").distinct())
    members = skew_aware_join(texts, groups, ["node"], "inner")

    size_in_blocks = F.sum(greatest("weight", lit(LEAST_TEXT_WEIGHT))) / BLOCK_WEIGHT
    component_sizes = members.groupBy("crowd", "root").agg(size_in_blocks.alias("load"))
    layout_aggs = alias_columns(
        largest=max_by("root", "load"),
        visiting=ceil(F.sum("load") - F.max("load")),
        settled=ceil(F.max("load")),
    )
    members = skew_aware_join(
        members, component_sizes.groupBy("crowd").agg(*layout_aggs), ["crowd"]
    )

    is_outside_largest = col("root") != col("largest")
    node_hash = xxhash64("node")
    num_outside_blocks = col("visiting")
    block = when(is_outside_largest, pmod(node_hash, num_outside_blocks)).otherwise(
        num_outside_blocks + pmod(node_hash, "settled")
    )
    partner_blocks = sequence(
        lit(0),
        num_outside_blocks + when(is_outside_largest, col("settled")).otherwise(0) - 1,
    )
    replicated = members.select(
        "crowd",
        "root",
        "text",
        *alias_columns(block=block, partner=explode(partner_blocks)),
    )
    tiles = replicated.withColumns(
        {"left": least("block", "partner"), "right": greatest("block", "partner")}
    )
    return tiles.groupBy("crowd", "left", "right").applyInArrow(
        lambda tile: _find_spanning_links(tile, rule), "node long, other long"
    )


def _find_spanning_links(tile: pa.Table, rule: SimilarityRule) -> pa.Table:
    """Return a spanning forest of the components connected by similar pairs in one tile."""
    sets = rule.sets(tile["text"].combine_chunks())
    roots = tile["root"].to_numpy().copy()
    left_mask, right_mask = (
        tile["block"].to_numpy() == tile[side].to_numpy() for side in ("left", "right")
    )
    is_similar = (
        weighted_jaccard_matrix(sets.only(left_mask), sets.only(right_mask))
        >= rule.threshold
    )
    links = []
    for row, match_mask in zip(np.flatnonzero(left_mask), is_similar):
        roots_to_merge = np.setdiff1d(roots[right_mask][match_mask], roots[row])
        links += [(roots[row], other_root) for other_root in roots_to_merge]
        roots[np.isin(roots, roots_to_merge)] = roots[row]
    return pa.table(
        list(np.array(links, np.int64).reshape(-1, 2).T), names=["node", "other"]
    )
