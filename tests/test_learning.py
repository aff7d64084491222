"""Tests that the models outperform a simple baseline on unseen data and are deterministic."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, size, trunc, when

from tests.comparing import assert_same_rows, run_sql
from tests.tables import VIN, make_timestamp, day, create_df, make_telemetry_row, values
from voltwarden.cross_checks import build_reference_sql
from voltwarden.learning import queries, topics
from voltwarden.learning.driving_styles import (
    EVENT_TYPES_BY_FEATURE,
    cluster_driving_styles,
)
from voltwarden.learning.thermal_warning import predict_thermal_risk
from voltwarden.sources.inputs import RawInputs


def _compute_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    positive = scores[labels == 1][:, None]
    negative = scores[labels == 0]
    return np.mean(positive > negative) + np.mean(positive == negative) / 2


def test_thermal_warning_holdout_auc_exceeds_historical_risk_baseline(spark, large_dir):
    predictions = queries.thermal_risk_early_warning(spark, large_dir).toArrow()
    assert_same_rows(
        predictions.drop_columns("risk_probability"),
        run_sql(build_reference_sql("thermal_outcomes"), large_dir),
    )
    baseline_scores, labels, model_scores = (
        predictions[name].to_numpy()
        for name in ("past_risk_share", "label", "risk_probability")
    )
    assert np.all((model_scores >= 0) & (model_scores <= 1))
    assert _compute_auc(model_scores, labels) > _compute_auc(baseline_scores, labels)


def test_thermal_warning_is_unaffected_by_post_cutoff_data_and_partitioning(
    spark, small_dir
):
    telemetry = RawInputs(spark, small_dir)["telemetry"]
    cutoff = day(24)
    perturbed_temp = when(col("dt") > cutoff, 150).otherwise(col("max_temp_value"))
    perturbed_df = telemetry.withColumn("max_temp_value", perturbed_temp).repartition(
        5, "msg_id"
    )
    original_scores, perturbed_scores = (
        values(predict_thermal_risk(df, cutoff), "vin", "risk_probability")
        for df in (telemetry, perturbed_df)
    )
    assert original_scores == perturbed_scores


def test_thermal_warning_falls_back_to_historical_risk_without_training_data(
    raw_inputs, caplog
):
    rows = [
        make_telemetry_row(make_timestamp(1), max_temp_value=101),
        make_telemetry_row(make_timestamp(2), max_temp_value=60),
        make_telemetry_row(make_timestamp(2), vin=None, max_temp_value=60),
    ]
    assert values(
        predict_thermal_risk(raw_inputs(telemetry=rows)["telemetry"], day(2))
    ) == [(VIN, 0.5, None, 0.5)]
    assert "No model can be learned" in caplog.text


def _compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        (
            (points[labels == cluster] - points[labels == cluster].mean(axis=0)) ** 2
        ).sum()
        for cluster in set(labels)
    )


@pytest.mark.parametrize("data", ["awkward_dir", "large_dir"])
def test_style_clustering_inertia_does_not_exceed_argmax_baseline(request, spark, data):
    data_dir = request.getfixturevalue(data)
    styles = queries.driver_style_segments(spark, data_dir).toArrow()
    assert_same_rows(
        styles.drop_columns("segment"),
        run_sql(build_reference_sql("event_mix"), data_dir),
    )
    points = np.column_stack(
        [styles[name].to_numpy() for name in EVENT_TYPES_BY_FEATURE]
    )
    assert set(styles["segment"].to_pylist()) <= {0, 1, 2, 3}
    assert _compute_inertia(points, styles["segment"].to_numpy()) <= _compute_inertia(
        points, points.argmax(axis=1)
    )


def test_style_clustering_uses_all_segments_when_one_feature_dominates(spark):
    points = [
        (0.9, 0.1, 0.0, 0.0),
        (0.5, 0.4, 0.0, 0.0),
        (0.5, 0.0, 0.4, 0.0),
        (0.1, 0.0, 0.0, 0.0),
    ] * 3
    features_df = create_df(
        spark, ", ".join(f"{name} double" for name in EVENT_TYPES_BY_FEATURE), points
    )
    segments = values(cluster_driving_styles(features_df).distinct())
    assert sorted(row[-1] for row in segments) == [0, 1, 2, 3]
    assert (
        values(cluster_driving_styles(features_df.repartition(3)).distinct())
        == segments
    )
    assert cluster_driving_styles(features_df.filter(lit(False))).isEmpty()


def test_topics_recover_complaint_categories_without_labels(spark, large_dir):
    texts = queries.feedback_topics(spark, large_dir)
    assert_same_rows(
        texts.select("source", "text_id", "category", "vin"),
        run_sql(build_reference_sql("user_texts"), large_dir),
    )
    raw = RawInputs(spark, large_dir)
    texts_without_tokens = topics.user_texts(
        raw["log_lines"], raw["change_log"]
    ).filter(size(topics.words("text")) == 0)
    assert values(texts.filter("topic < 0"), "text_id") == values(
        texts_without_tokens, "text_id"
    )
    topic_category_counts = Counter(
        values(
            texts.filter("source = 'COMPLAINT' AND topic >= 0").dropna(
                subset="category"
            ),
            "topic",
            "category",
        )
    )
    majority_count = sum(
        max(
            count
            for (topic, _), count in topic_category_counts.items()
            if topic == topic_id
        )
        for topic_id in {t for t, _ in topic_category_counts}
    )
    assert majority_count / topic_category_counts.total() > 0.75

    weekly_counts = Counter(
        values(
            texts.dropna(subset="submit_date"), trunc("submit_date", "week"), "topic"
        )
    )
    assert values(
        topics.compute_weekly_trends(texts), "week_start", "topic", "text_cnt"
    ) == [(*key, n) for key, n in weekly_counts.items()]


def test_tokenizer_handles_long_mixed_script_text(spark):
    texts = create_df(spark, "text string", [("a " * 20_000 + "Brakes, 电池衰减!",)])
    assert values(texts, topics.words("text")) == [["brakes", "电池", "池衰", "衰减"]]


@pytest.mark.parametrize(
    "worded", [[], ["unique", "brakes squeal", "squeal from brakes"]]
)
def test_only_texts_without_tokens_have_no_topic(spark, worded):
    texts = create_df(
        spark, "id int, text string", list(enumerate([None, "", "🔋", *worded]))
    )
    assignments = values(
        topics.fit_and_assign_topics(
            texts, topics.TopicSettings(topics=2, iterations=2)
        ),
        "id",
        "topic",
        "topic_terms",
    )
    assert assignments[:3] == [(text_id, topics.NO_TOPIC, None) for text_id in range(3)]
    assert all(
        set(text.split()) <= set(terms.split())
        for text, (*_, terms) in zip(worded, assignments[3:], strict=True)
    )


@pytest.mark.parametrize("share", [0.15, 0.4])
def test_feedback_spike_gets_own_topic_and_appears_in_weekly_trends(
    spark, large_dir, share
):
    raw = RawInputs(spark, large_dir)
    baseline_df = topics.user_texts(raw["log_lines"], raw["change_log"])
    injected_count = round(baseline_df.count() * share / (1 - share))
    # These reports are synthetic test data.
    injected_rows = [
        ("PLANTED", "airbag exploded unprompted", day(33))
    ] * injected_count
    injected_df = create_df(
        spark, "source string, text string, submit_date date", injected_rows
    )
    texts = topics.fit_and_assign_topics(
        baseline_df.unionByName(injected_df, allowMissingColumns=True)
    )

    ((topic, terms),) = set(
        values(texts.filter("source = 'PLANTED'"), "topic", "topic_terms")
    )
    assert terms.split()[:3] == ["airbag", "exploded", "unprompted"]
    assert texts.filter(col("topic") == topic).count() < 1.25 * injected_count
    weekly_shares = dict(
        values(
            topics.compute_weekly_trends(texts).filter(col("topic") == topic),
            "week_start",
            "text_share",
        )
    )
    assert weekly_shares.pop(day(32)) > 40 > 2 * max(weekly_shares.values(), default=0)


def test_weekly_trends_match_hand_computed_values(spark):
    schema = (
        "source string, vin string, submit_date date, topic int, topic_terms string"
    )
    rows = [
        ("APP", "A", day(4), 0, "x"),
        ("COMPLAINT", "A", day(10), 0, "x"),
        ("APP", None, day(5), 0, "x"),
    ]
    rows += [
        ("APP", "B", day(5), -1, None),
        ("COMPLAINT", "B", day(11), 0, "x"),
        ("APP", "C", None, 0, "x"),
    ]
    assert values(topics.compute_weekly_trends(create_df(spark, schema, rows))) == [
        (day(4), -1, None, 1, 0, 1, 25.0),
        (day(4), 0, "x", 3, 1, 1, 75.0),
        (day(11), 0, "x", 1, 1, 1, 100.0),
    ]
