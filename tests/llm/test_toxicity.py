"""Tests that the label model recovers known accuracies and correlations, and the classifier performs well on held-out data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    mutate_text,
    generate_words,
    generate_text,
)
from voltwarden.llm.label_model import UNLABELLED, fit_label_model
from voltwarden.llm.queries import is_held_out, read_table, toxicity_scores
from voltwarden.llm.toxicity import (
    TrainingSettings,
    _drop_sample_near_duplicates,
    drop_toxic,
    sample_labelled_examples,
    score_toxicity,
    train_toxicity,
)
from voltwarden.llm.toxicity_voters import Voters
from voltwarden.llm.words import Words

# The abusive sentences in this file are synthetic test data.
INSULTS = ["idiot", "moron", "scum", "worthless", "bastard", "vermin", "pathetic"]


def test_label_model_recovers_accuracies_and_correlated_voter_without_labels():
    np_rng = np.random.default_rng(3)
    true_labels = np_rng.random(60_000) < 0.2
    votes = np.array([1, 1, 1, 1, 0, 1])
    fire_rates = np.array(
        [[0.02, 0.10, 0.05, 0.20, 0.70], [0.60, 0.80, 0.50, 0.40, 0.10]]
    )
    fired = np_rng.random((len(true_labels), 5)) < fire_rates[true_labels.astype(int)]
    fired = np.column_stack(
        [fired, fired[:, 2] ^ (np_rng.random(len(true_labels)) < 0.03)]
    )
    patterns, counts = np.unique(fired, axis=0, return_counts=True)

    model = fit_label_model(patterns, counts, np.full(len(counts), UNLABELLED), votes)
    assert model.prior == pytest.approx(0.2, abs=0.02)
    accuracies = [
        np.mean(true_labels[mask] == vote) for mask, vote in zip(fired.T, votes)
    ]
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)
    assert model.correlations[2, 5] > 0.7 and abs(model.correlations[0, 1]) < 0.1
    assert model.parents[5] == 2 or model.parents[2] == 5
    single_posterior, correlated_posterior = model.posterior(
        np.array([[0, 0, 1, 0, 0, 0], [0, 0, 1, 0, 0, 1]], bool)
    )
    assert correlated_posterior == pytest.approx(single_posterior, abs=0.1)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("", {"no_listed_word"}),
        ("Thank you, the classic scumble works.", {"courtesy", "no_listed_word"}),
        ("Take out the trash.", {"dehumanising", "stray_listed_words"}),
        (
            "SHUT UP, IDIOTIC salaud",
            {
                "dismissals",
                "insults",
                "french",
                "dense_listed_words",
                "frequent_listed_words",
            },
        ),
    ],
)
def test_expected_voters_fire(text, expected):
    assert {
        name
        for name, fired in zip(Voters().votes, Voters().fire(pa.array([text]))[0])
        if fired
    } == expected


def test_classifier_learns_toxic_words_outside_voter_lexicons(spark, rng):
    common_words = generate_words(rng, 300)

    def make_text(*extra_words):
        return " ".join([*rng.choices(common_words, k=60), *extra_words])

    unlisted_words = ["flarf", "glorch", "yutzle"]
    texts = [make_text() for _ in range(700)] + [
        make_text(*rng.sample(INSULTS, 2), *rng.sample(unlisted_words, 2))
        for _ in range(100)
    ]
    model = train_toxicity(
        documents(spark, texts), training=TrainingSettings(max_examples=600)
    )
    long_text = make_text(
        *rng.choices(common_words, k=300_000), *INSULTS, *unlisted_words
    )
    eval_texts = [
        make_text(),
        make_text(*unlisted_words),
        make_text(*INSULTS[:4]),
        long_text,
    ]
    assert [
        row.predicted
        for row in collect_sorted(score_toxicity(documents(spark, eval_texts), model))
    ] == [0, 1, 1, 1]


def test_passages_overlap_and_cover_each_text():
    passages, counts = Words.between_spaces(
        pa.array(["a b c d e f g", "", "h i", "j k l m"])
    ).passages(4)
    assert (
        "".join(passages.vocabulary.take(passages.codes).to_pylist())
        == "abcd" + "cdef" + "defg" + "hi" + "jklm"
    )
    assert (passages.sizes.tolist(), counts.tolist()) == (
        [4, 4, 4, 0, 2, 4],
        [3, 1, 1, 1],
    )


def test_detects_abuse_and_ignores_isolated_insults_in_long_texts(spark, rng):
    # Frequencies follow Zipf's law, so a text's vocabulary keeps growing with its length.
    vocabulary = generate_words(rng, 100_000)
    cum_weights = np.cumsum(1 / np.arange(1, 100_001)).tolist()

    def make_text(size, insult_rate=0.0):
        words = rng.choices(vocabulary, cum_weights=cum_weights, k=size)
        for position in rng.sample(range(size), round(insult_rate * size)):
            words[position] = rng.choice(INSULTS)
        return " ".join(words)

    docs = documents(
        spark,
        [
            make_text(rng.randint(150, 600), 0.016 * (doc_id < 80))
            for doc_id in range(600)
        ],
    )
    model = train_toxicity(
        docs, docs.withColumn("toxic", (col("doc_id") < 80).cast("int"))
    )
    sizes = (20_000, 60_000, 200_000)
    toxic_passage = make_text(1_000, 0.016)
    filler = make_text(50_250)
    toxic = [make_text(size, 0.016) for size in sizes] + [
        f"{toxic_passage} {filler}",
        f"{filler} {toxic_passage} {filler}",
        f"{filler} {toxic_passage}",
    ]
    clean = [make_text(size) for size in sizes] + [
        " ".join(f"{make_text(5_000)} {word}" for word in INSULTS)
    ]
    expected = [1] * len(toxic) + [0] * len(clean)
    eval_docs = documents(spark, [*toxic, *clean])
    assert [
        row.predicted for row in collect_sorted(score_toxicity(eval_docs, model))
    ] == expected
    assert [row.text for row in collect_sorted(drop_toxic(eval_docs, model))] == clean
    density_voter_index = list(Voters().votes).index("dense_listed_words")
    assert (
        Voters().fire(pa.array([*toxic, *clean]))[:, density_voter_index].tolist()
        == expected
    )


def test_toxic_near_duplicates_do_not_bias_model_against_benign_words(spark, rng):
    benign_text = generate_text(rng, 80)
    toxic = [f"{benign_text} idiot scum {generate_text(rng, 2)}" for _ in range(200)]
    toxic += [
        f"{generate_text(rng, 60)} {' '.join(rng.sample(INSULTS, 3))}"
        for _ in range(40)
    ]
    docs = documents(spark, [*toxic, *(generate_text(rng, 60) for _ in range(300))])
    model = train_toxicity(
        docs, docs.withColumn("toxic", (col("doc_id") < len(toxic)).cast("int"))
    )
    assert score_toxicity(documents(spark, [benign_text]), model).first().score < 0.1


def test_sample_drops_near_duplicates_and_keeps_texts_with_shared_footer(spark, rng):
    footer = generate_text(rng, 60)
    # The shortest texts have a pairwise similarity of 0.78.
    distinct_texts = [
        f"{generate_text(rng, size)} {footer}"
        for size in (8, 40, 200)
        for _ in range(40)
    ]
    near_duplicates = [mutate_text(rng, text, 1) for text in distinct_texts[-20:] * 3]
    sample = spark.createDataFrame(
        list(enumerate([*distinct_texts, *near_duplicates])), "draw long, text string"
    )
    assert [
        row.text for row in collect_sorted(_drop_sample_near_duplicates(sample), "draw")
    ] == distinct_texts


def test_training_scans_documents_twice_and_examples_once(spark, rng):
    def with_read_counter(source_df):
        read_counter = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                read_counter.add(len(batch))
                yield batch

        return source_df.mapInArrow(count_rows, source_df.schema), read_counter

    df = documents(spark, [generate_text(rng, 60) for _ in range(50)]).withColumn(
        "toxic", col("doc_id") % 2
    )
    (docs, doc_reads), (examples, example_reads) = with_read_counter(
        df
    ), with_read_counter(df)
    train_toxicity(docs, examples)
    assert (doc_reads.value, example_reads.value) == (100, 50)


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS * 2])
def test_handles_edge_cases_and_column_name_collisions(spark, texts):
    docs = documents(spark, texts).selectExpr(
        "*", "'old' AS score", "1 AS toxic", "2 AS draw"
    )
    labels = spark.createDataFrame(
        [(0, None), (1, 0), (1, 0), (None, 1), (99, 1)], "doc_id long, toxic int"
    )
    model = train_toxicity(docs, sample_labelled_examples(docs, labels))
    rows = score_toxicity(docs, model).collect()
    assert len(rows) == len(texts) and all(
        0 <= row.score < 0.5 and row.predicted == 0 for row in rows
    )
    assert collect_sorted(drop_toxic(docs, model)) == collect_sorted(docs)


def test_held_out_precision_and_recall_without_label_leakage(
    spark, large_dir, tmp_path
):
    labels = read_table(spark, large_dir, "labels")
    read_table(spark, large_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    # Flip the held-out labels so that any leakage into training degrades the model.
    flipped = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels.withColumn("toxic", flipped).write.parquet(f"{tmp_path}/labels.parquet")

    rows = (
        toxicity_scores(spark, str(tmp_path))
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    # About 5% of the texts labelled toxic contain no abusive words, so perfect recall is impossible.
    assert true_positives / sum(row.toxic for row in rows) > 0.9
    assert true_positives / sum(row.predicted for row in rows) > 0.97
