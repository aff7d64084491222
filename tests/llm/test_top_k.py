"""Tests that tiled top-k search matches brute-force search regardless of the tile settings."""

from __future__ import annotations

import math

import duckdb
import pytest

from tests.comparing import assert_same_rows
from voltwarden.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from voltwarden.llm.top_k import TileSettings, quantise, search

INTEGER_VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(vectors, k, skip_own_id=True):
    result = []
    for query_id, query in sorted(vectors.items()):
        scores = {
            candidate_id: sum(a * b for a, b in zip(query, candidate))
            for candidate_id, candidate in vectors.items()
        }
        top_k = sorted(
            (-score, candidate_id)
            for candidate_id, score in scores.items()
            if candidate_id != query_id or not skip_own_id
        )[:k]
        result += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(top_k, 1)
        ]
    return result


@pytest.mark.parametrize(
    "tiling",
    [
        TileSettings(),
        TileSettings(block_values=90, tile_queries=4, tile_candidates=7, fan_in=2),
    ],
)
@pytest.mark.parametrize("skip_own_id", [True, False])
def test_breaks_ties_by_smallest_id(spark, rng, tiling, skip_own_id):
    vectors = {
        vec_id: [rng.randint(-1, 1) for _ in range(3)] for vec_id in range(-60, 90)
    }
    df = spark.createDataFrame(vectors.items(), INTEGER_VECTOR_SCHEMA).selectExpr(
        "*", "1 AS score", "2 AS id", "3 AS part"
    )
    actual = search(df, df, 4, skip_own_id=skip_own_id, tiling=tiling)
    assert sorted(actual.collect()) == brute_force_top_k(vectors, 4, skip_own_id)


def test_handles_large_ragged_and_duplicate_vectors(spark):
    vectors = {1: [2**30 + 1, 3], 2: [2**30 + 3], 3: [], 4: [-(2**30) - 1, 1, 9]}
    df = spark.createDataFrame(
        [*vectors.items(), *vectors.items(), (None, [1]), (5, None), (6, [1, None])],
        INTEGER_VECTOR_SCHEMA,
    )
    assert sorted(search(df, df, 5).collect()) == brute_force_top_k(vectors, 5)


def test_clamps_scores_to_long_range(spark):
    df = spark.createDataFrame(
        [(0, [2**62]), (1, [2**62]), (2, [-(2**62)])], INTEGER_VECTOR_SCHEMA
    )
    assert [
        row.score for row in sorted(search(df.filter("vec_id = 0"), df, 2).collect())
    ] == [2**63 - 1, -(2**63)]


def test_excludes_null_and_non_finite_vectors(spark):
    vectors = [
        [0.5, -0.001],
        [0.25, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [None, 1.0],
        None,
    ]
    df = spark.createDataFrame(
        enumerate(vectors), "vec_id long, embedding array<double>"
    )
    assert sorted(search(df, df, 3).collect()) == [(0, 1, 1, 0.124), (1, 1, 0, 0.124)]
    quantised = df.withColumn("embedding", quantise("embedding", 256))
    assert sorted(search(quantised, quantised, 3).collect()) == brute_force_top_k(
        {0: [128, -1], 1: [64, 256]}, 3
    )


def test_returns_no_rows_without_eligible_pairs(spark):
    df = spark.createDataFrame([(0, [1])], INTEGER_VECTOR_SCHEMA)
    for queries, candidates in ((df, df), (df.limit(0), df), (df, df.limit(0))):
        assert search(queries, candidates, 5).collect() == []


def test_sample_nearest_vectors_match_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        assert_same_rows(
            nearest_vectors(spark, small_dir),
            connection.sql(NEAREST_VECTORS_SQL).to_arrow_table(),
        )
