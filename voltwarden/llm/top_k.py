"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and candidates into shards, and each is packed into one matrix. A task
multiplies one block by one shard, tile by tile, and keeps k candidates per query. The per-shard lists are then combined
by tree aggregation. Nothing is broadcast and the cross join is never materialised as rows, so either side may be too
large for a single machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from voltwarden.functions.columns import alias_columns
from voltwarden.llm.batches import to_list_array, to_struct_array, list_sizes
from voltwarden.operators.combine import union_by_name
from voltwarden.session import materialize

INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class TileSettings:
    """Size limits that bound memory use without affecting results.

    A block or shard has about ``block_values`` vector components. A score tile is ``tile_queries`` by
    ``tile_candidates``, and each merge combines ``fan_in`` lists per query. Blocks are processed in waves of
    ``wave_blocks``, which limits how many times the candidates are replicated in one shuffle.
    """

    block_values: int = 1 << 20
    tile_queries: int = 256
    tile_candidates: int = 4096
    fan_in: int = 32
    wave_blocks: int = 4


def quantise(vector: Column | str, scale: int) -> Column:
    """Quantise each component x to the long ``floor(scale * x)``, or null if x is not finite."""
    return transform(
        vector, lambda x: when(_is_finite(x), floor(scale * x.cast("double")))
    )


def _is_finite(value: Column) -> Column:
    return coalesce(F.abs(value.cast("double")) < math.inf, lit(False))


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own_id: bool = True,
    tiling: TileSettings = TileSettings(),
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, 1-based ``rank``, ``id_col`` and ``score``.

    Ties are broken by the smaller id. Integer vectors give exact long scores, clamped to the range of a long; others
    give doubles. Shorter vectors are treated as zero-padded. Rows with a null id, a null vector, or a null or non-finite
    component are ignored. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    is_integral = all(
        isinstance(df.schema[vector_col].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    element_type = "long" if is_integral else "double"
    blocks, n_blocks = _pack_vectors(queries, id_col, vector_col, element_type, tiling)
    min_shards = math.ceil(
        queries.sparkSession.sparkContext.defaultParallelism / n_blocks
    )
    shards, n_shards = _pack_vectors(
        candidates, id_col, vector_col, element_type, tiling, min_shards
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, left, right in zip(
                batch["shard"], batch["queries"], batch["candidates"]
            ):
                ids, top_k = _top_k_in_shard(
                    left.values, right.values, k, skip_own_id, tiling
                )
                yield pa.record_batch(
                    {
                        "query_id": ids,
                        "shard": pa.repeat(shard, len(ids)),
                        "best": top_k,
                    }
                )

    def search_wave(first: int) -> DataFrame:
        last = min(first + tiling.wave_blocks, n_blocks) - 1
        left = blocks.filter(col("part").between(first, last))
        left = left.select(
            *alias_columns(
                block="part", shard=_explode_range(0, n_shards - 1), queries="members"
            )
        )
        right = shards.select(
            *alias_columns(
                block=_explode_range(first, last), shard="part", candidates="members"
            )
        )
        schema = f"query_id long, shard int, best array<struct<score {element_type}, inverse_id long>>"
        top_k_lists = left.join(right.hint("merge"), ["block", "shard"]).mapInArrow(
            score_batches, schema
        )
        return _merge_top_k_lists(top_k_lists, n_shards, k, tiling.fan_in)

    *earlier_starts, final_start = range(0, n_blocks, tiling.wave_blocks)
    if earlier_starts:
        blocks, shards = materialize(blocks), materialize(shards)
    merged = union_by_name(
        *(materialize(search_wave(start)) for start in earlier_starts),
        search_wave(final_start),
    )
    ranked = merged.select("query_id", posexplode("best"))
    candidate_id = bitwise_not("col.inverse_id").alias(id_col)
    return ranked.select(
        "query_id", (col("pos") + 1).alias("rank"), candidate_id, "col.score"
    )


def _explode_range(first: int, last: int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _pack_vectors(
    df: DataFrame,
    id_col: str,
    vector_col: str,
    element_type: str,
    tiling: TileSettings,
    min_buckets: int = 1,
) -> tuple[DataFrame, int]:
    """Hash valid rows into size-bounded buckets. Return one ``members`` row per bucket, and the bucket count."""
    df = df.select(
        *alias_columns(
            id=col(id_col).cast("long"),
            vector=col(vector_col).cast(f"array<{element_type}>"),
        )
    )
    valid_df = df.filter(col("id").isNotNull() & forall("vector", _is_finite))
    valid_df = materialize(valid_df.groupBy("id").agg(F.min("vector").alias("vector")))
    n_rows, max_dim = valid_df.agg(count("*"), F.max(size("vector"))).first()
    n_buckets = max(
        min_buckets, math.ceil(n_rows * (max_dim or 1) / tiling.block_values)
    )
    bucket = pmod(xxhash64("id"), lit(n_buckets)).cast("int").alias("part")
    return (
        valid_df.groupBy(bucket).agg(
            collect_list(struct("id", "vector")).alias("members")
        ),
        n_buckets,
    )


def _merge_top_k_lists(df: DataFrame, n_shards: int, k: int, fan_in: int) -> DataFrame:
    """Merge top-k lists, ``fan_in`` shards at a time. Ids are bit-inverted so a descending sort favours smaller ids."""
    top_k = F.slice(sort_array(flatten(collect_list("best")), asc=False), 1, k)
    while n_shards > 1:
        df = df.groupBy("query_id", floor(col("shard") / fan_in).alias("shard")).agg(
            top_k.alias("best")
        )
        n_shards = math.ceil(n_shards / fan_in)
    return df


def _as_matrix(members: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their vectors as a zero-padded matrix."""
    members = members.sort(by="id")
    vectors = members.field("vector")
    values = vectors.flatten().to_numpy()
    sizes = list_sizes(vectors)
    matrix = np.zeros((len(sizes), sizes.max()), values.dtype)
    matrix[np.arange(sizes.max()) < sizes[:, None]] = values
    return members.field("id").to_numpy(), matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Integer inputs use floating point only when the result is exact."""
    dim = min(left.shape[1], right.shape[1])
    left, right = left[:, :dim], right[:, :dim]
    left_float = left.astype(np.float64)
    right_float = right.astype(np.float64)
    if left.dtype.kind == "f":
        return np.nan_to_num(
            left_float @ right_float.T, nan=-np.inf, posinf=np.inf, neginf=-np.inf
        )
    if (
        np.abs(left_float).max(initial=0) * np.abs(right_float).max(initial=0) * dim
        < 2**52
    ):
        return (left_float @ right_float.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.T.astype(object), INT64_INFO.min, INT64_INFO.max
    ).astype(np.int64)


def _select_top_k(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select each row's top k scores and ids without sorting, preserving column order. Ties keep the leftmost."""
    ids = np.broadcast_to(ids, scores.shape)
    if scores.shape[1] <= k:
        return scores, ids
    cutoff = np.partition(scores, -k, axis=1)[:, [-k]]
    mask = scores >= cutoff
    n_excess = mask.sum(axis=1) - k
    tied_rows = np.flatnonzero(n_excess)
    is_tied = scores[tied_rows] == cutoff[tied_rows]
    mask[tied_rows] &= ~is_tied | (
        is_tied[:, ::-1].cumsum(axis=1)[:, ::-1] > n_excess[tied_rows, None]
    )
    return scores[mask].reshape(-1, k), ids[mask].reshape(-1, k)


def _top_k_in_shard(
    block: pa.StructArray,
    shard: pa.StructArray,
    k: int,
    skip_own_id: bool,
    tiling: TileSettings,
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the query ids and each query's top ``k`` candidates in one shard, by descending score."""
    (query_ids, queries), (candidate_ids, candidates) = _as_matrix(block), _as_matrix(
        shard
    )
    top_k_lists = []
    for rows in _chunk_slices(len(queries), tiling.tile_queries):
        # Select k + 1 so that k candidates remain after removing the self-match.
        tiles = [
            _select_top_k(
                _inner_products(queries[rows], candidates[columns]),
                candidate_ids[columns],
                k + 1,
            )
            for columns in _chunk_slices(len(candidates), tiling.tile_candidates)
        ]
        scores, ids = _select_top_k(*map(np.hstack, zip(*tiles)), k + 1)
        order = np.lexsort((~ids, scores))[:, ::-1]
        scores = np.take_along_axis(scores, order, 1)
        ids = np.take_along_axis(ids, order, 1)
        mask = (ids != query_ids[rows, None]) | (not skip_own_id)
        mask &= mask.cumsum(axis=1) <= k
        top_k_lists.append(
            to_list_array(
                to_struct_array(score=scores[mask], inverse_id=~ids[mask]),
                mask.sum(axis=1),
            )
        )
    return query_ids, pa.concat_arrays(top_k_lists)


def _chunk_slices(length: int, chunk_size: int) -> list[slice]:
    return [slice(start, start + chunk_size) for start in range(0, length, chunk_size)]
