"""Toxicity scoring with weak supervision.

1. Lexicons mined from labelled examples, if any, are added to the built-in voters (labelling functions).
2. The voters run over the whole corpus, and a label model learns their accuracies and correlations from vote counts.
3. Its posteriors are the soft labels for a logistic regression over terms, which also learns terms no voter covers.

Scoring needs only the final linear model, whose only input is the text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    nullif,
    xxhash64,
)

from voltwarden.functions.columns import alias_columns
from voltwarden.llm.batches import (
    to_list_array,
    to_struct_array,
    list_sizes,
    map_slices,
    segment_indices,
    sanitize_text,
)
from voltwarden.llm.dart_minhash import compute_band_keys, compute_signatures
from voltwarden.llm.exact_links import verify_pairs
from voltwarden.llm.label_model import UNLABELLED, LabelModel, fit_label_model, sigmoid
from voltwarden.llm.near_duplicates import NearDuplicateSettings
from voltwarden.llm.terms import (
    PASSAGE_WORDS,
    find_terms,
    mine_toxic_terms,
    term_match_weight,
    find_most_toxic_passages,
)
from voltwarden.llm.toxicity_voters import Voters
from voltwarden.llm.words import Words
from voltwarden.session import materialize

THRESHOLD = 0.7

# A training text is dropped only if it is a verified near-duplicate of an earlier one under these settings.
NEAR_DUPLICATE_SETTINGS = NearDuplicateSettings()

MAX_SWEEPS = 200


@dataclass(frozen=True)
class TrainingSettings:
    """Training size limits and regularisation strength.

    Lexicons are mined from at most ``max_examples`` labelled texts, and the classifier is fitted on at most as many
    texts with posterior labels, over ``max_terms`` terms. The label model uses every document.
    """

    max_examples: int = 20_000
    max_terms: int = 2_000
    ridge: float = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier, with the voters and the label model used to train it."""

    weights: Mapping[str, float]
    intercept: float
    voters: Voters
    label_model: LabelModel

    def score(self, text: Column | str = "text") -> Column:
        """Return a score in [0, 1]: the maximum over overlapping passages that cover the whole text.

        Null texts, empty texts and texts with no matching term get the minimum score.
        """
        terms = list(self.weights)
        weights = np.array(list(self.weights.values()))
        intercept = self.intercept

        def score_batch(texts: pa.Array) -> pa.Array:
            text_indices, term_ids, match_weights = _find_top_passage_matches(
                texts, terms, weights
            )
            return pa.array(
                sigmoid(
                    intercept
                    + np.bincount(text_indices, weights[term_ids], len(texts))
                    * match_weights
                )
            )

        return map_slices(score_batch, "double", sanitize_text(text))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if score >= threshold), replacing any existing columns with those names."""
    return docs.withColumn("score", model.score()).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, with the schema unchanged."""
    return docs.filter(model.score() < threshold)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, training: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Return ``text`` and ``toxic`` for up to ``max_examples`` labelled ids, sampled by hash. Ignores null labels."""
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample = materialize(
        _bottom_k_sample(
            valid_labels.withColumn("draw", xxhash64("doc_id")), training.max_examples
        )
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("text", "toxic")
    )


def train_toxicity(
    docs: DataFrame,
    examples: DataFrame | None = None,
    voters: Voters = Voters(),
    training: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Train a model on the texts of ``docs`` and optional ``examples`` with ``text`` and ``toxic`` (0 or 1) columns.

    The documents are scanned twice, for voting and for sampling, and the examples once. If the input has no toxicity
    signal, such as an empty table, the model gives every text a low score.
    """
    texts = _with_sample_hash(docs, lit(UNLABELLED))
    if examples is not None:
        examples = _deduplicate_texts(
            _with_sample_hash(examples, col("toxic").cast("int")).filter(
                "toxic IN (0, 1)"
            )
        )
        examples = _drop_sample_near_duplicates(
            examples.filter(_is_sampled(examples, training.max_examples))
        )
        voters = voters.with_mined(mine_toxic_terms(examples, training.max_terms))
        texts = texts.unionByName(examples)
    votes_df = _compute_vote_patterns(texts, voters)
    label_model = _fit_label_model_from_votes(votes_df, voters)

    posterior = map_slices(
        lambda batch: pa.array(label_model.posterior(voters.fire(batch))),
        "double",
        col("text"),
    )
    soft_label = coalesce(nullif("toxic", lit(UNLABELLED)), posterior)
    sample = _drop_sample_near_duplicates(
        _deduplicate_texts(texts.filter(_is_sampled(votes_df, training.max_examples)))
    )
    train_df = materialize(sample.withColumn("toxic", soft_label))
    mined_terms = mine_toxic_terms(train_df, training.max_terms)
    # Lexicon terms that are too rare to get their own weight share a single feature.
    term_to_feature = dict.fromkeys(voters.terms, len(mined_terms)) | {
        term: i for i, term in enumerate(mined_terms)
    }
    intercept, weights = _fit_classifier(
        train_df, term_to_feature, len(mined_terms) + 1, training.ridge
    )
    term_weights = {
        term: float(weights[i]) for term, i in term_to_feature.items() if weights[i] > 0
    }
    return ToxicityModel(term_weights, intercept, voters, label_model)


def _find_top_passage_matches(
    texts: pa.Array, terms: Sequence[str], weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text and term indices of matches in each text's top-scoring passage, and that passage's match weight."""
    passages, counts = Words.normalised(texts).passages(PASSAGE_WORDS)
    passages = passages.distinct()
    positions, term_ids = find_terms(passages, terms)
    passage_ids = passages.owners()[positions]
    match_weights = term_match_weight(passages)
    top_ids = find_most_toxic_passages(
        np.bincount(passage_ids, weights[term_ids], len(match_weights)) * match_weights,
        counts,
    )
    text_indices = segment_indices(counts)[passage_ids]
    in_top_passage = passage_ids == top_ids[text_indices]
    return (
        text_indices[in_top_passage],
        term_ids[in_top_passage],
        match_weights[top_ids],
    )


def _bottom_k_sample(df: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` rows with the smallest ``draw``, a uniform hash. Only about twice that many are sorted."""
    df = materialize(df)
    fraction = min(1.0, (2 * size + 100) / max(df.count(), 1))
    return (
        df.filter(col("draw") <= (2 * fraction - 1) * 2.0**63)
        .orderBy("draw")
        .limit(size)
    )


def _with_sample_hash(df: DataFrame, label: Column) -> DataFrame:
    """Select each row's full ``text``, its ``toxic`` label and its sampling hash, ``draw``."""
    return df.select(
        *alias_columns(text=sanitize_text("text"), toxic=label)
    ).withColumn("draw", xxhash64("text"))


def _is_sampled(df: DataFrame, size: int) -> Column:
    """Return a predicate for whether ``draw`` is among the ``size`` smallest distinct values in ``df``."""
    max_hash = (
        _bottom_k_sample(df.select("draw").distinct(), size)
        .agg(F.max("draw"))
        .first()[0]
    )
    return col("draw") <= lit(max_hash)


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    return materialize(texts.groupBy("draw", "text").agg(F.max("toxic").alias("toxic")))


def _drop_sample_near_duplicates(sample: DataFrame) -> DataFrame:
    """Remove near-duplicates from a bounded sample, so their shared words are not mistaken for toxicity signals.

    MinHash LSH only generates candidates, pairing a text with the one that has the smallest ``draw`` in each of its
    buckets. Pairs are verified on the full texts, so texts that only share a passage are all kept.
    """

    def compute_buckets(batch: pa.Array) -> pa.Array:
        n_bands = NEAR_DUPLICATE_SETTINGS.bands
        band_size = NEAR_DUPLICATE_SETTINGS.rows_per_band
        keys = compute_band_keys(
            compute_signatures(
                NEAR_DUPLICATE_SETTINGS.sets(batch), n_bands * band_size
            ),
            band_size,
        )
        return to_list_array(keys.ravel(), np.full(len(keys), n_bands))

    texts = sample.select(col("draw").alias("node"), "text")
    buckets = map_slices(compute_buckets, "array<long>", col("text"), max_items=1 << 18)
    bucketed = materialize(texts.select("node", buckets.alias("buckets")))
    entries = bucketed.select("node", explode("buckets").alias("bucket"))
    min_nodes = (
        entries.groupBy("bucket")
        .agg(*alias_columns(other=F.min("node"), size=count("*")))
        .filter("size > 1")
    )
    pairs = (
        entries.join(broadcast(min_nodes), "bucket")
        .filter("node <> other")
        .select("node", "other")
    )
    pairs = materialize(pairs.distinct())
    candidate_nodes = pairs.select(explode(array("node", "other")).alias("node"))
    duplicates = verify_pairs(
        pairs,
        texts.join(broadcast(candidate_nodes), "node", "semi"),
        NEAR_DUPLICATE_SETTINGS,
    )
    return sample.join(
        broadcast(materialize(duplicates.select(col("node").alias("draw")))),
        "draw",
        "anti",
    )


def _compute_vote_patterns(texts: DataFrame, voters: Voters) -> DataFrame:
    """Encode each text's votes as a ``pattern`` bitmask with one bit per voter."""
    if len(voters.votes) > 63:
        raise ValueError("A pattern of votes must fit 63 bits.")
    bits = 1 << np.arange(len(voters.votes))
    pattern = map_slices(
        lambda batch: pa.array(voters.fire(batch) @ bits), "long", col("text")
    )
    return materialize(texts.select("draw", "toxic", pattern.alias("pattern")))


def _fit_label_model_from_votes(votes_df: DataFrame, voters: Voters) -> LabelModel:
    """Count the vote patterns over all texts, and fit the label model to the counts."""
    votes = np.array(list(voters.votes.values()))
    pattern_counts = votes_df.groupBy("pattern", "toxic").count().collect()
    patterns, labels, counts = (
        np.array(sorted(pattern_counts), np.int64).reshape(-1, 3).T
    )
    fired = (patterns[:, None] >> np.arange(len(votes)) & 1).astype(bool)
    return fit_label_model(fired, counts, labels, votes)


def _fit_classifier(
    train_df: DataFrame,
    term_to_feature: Mapping[str, int],
    n_features: int,
    l2_penalty: float,
) -> tuple[float, np.ndarray]:
    """Extract sparse term features from the bounded sample on the executors, then fit on the driver.

    Labels do not say where in a text the abuse is, so each is assigned to the passage with the highest term density.
    """
    terms = list(term_to_feature)
    feature_ids = np.array(list(term_to_feature.values()), np.int64)

    def featurise(batch: pa.Array) -> pa.Array:
        text_indices, term_ids, match_weights = _find_top_passage_matches(
            batch, terms, np.ones(len(terms))
        )
        flat_indices, counts = np.unique(
            text_indices * n_features + feature_ids[term_ids], return_counts=True
        )
        entries = to_struct_array(
            feature=flat_indices % n_features,
            value=counts * match_weights[flat_indices // n_features],
        )
        return to_list_array(
            entries, np.bincount(flat_indices // n_features, minlength=len(batch))
        )

    entries = map_slices(
        featurise, "array<struct<feature long, value double>>", col("text")
    )
    sample = (
        train_df.select(*alias_columns(draw=xxhash64("text"), entries=entries), "toxic")
        .toArrow()
        .sort_by("draw")
    )
    vectors = sample["entries"].combine_chunks()
    rows, (feature, value) = segment_indices(list_sizes(vectors)), (
        field.to_numpy() for field in vectors.flatten().flatten()
    )
    by_feature = np.split(
        np.argsort(feature, kind="stable"),
        np.cumsum(np.bincount(feature, minlength=n_features))[:-1],
    )
    return fit_logistic(
        [(rows[indices], value[indices]) for indices in by_feature],
        sample["toxic"].to_numpy(),
        l2_penalty,
    )


def fit_logistic(
    columns: Sequence[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    l2_penalty: float,
) -> tuple[float, np.ndarray]:
    """Fit an L2-regularised logistic regression on soft targets, returning the intercept and non-negative weights.

    Each sparse column is a pair of row indices and values. Uses coordinate descent with Newton steps, clipped so that
    no row's log odds change by more than 1. Weights are non-negative so that benign words cannot offset abusive ones.
    """
    # Add two non-toxic rows with no features so that the intercept is defined even for empty input.
    targets = np.append(targets, [0.0, 0.0])
    columns = [(np.arange(len(targets)), np.ones(len(targets))), *columns]
    weights = np.zeros(len(columns))
    log_odds = np.zeros(len(targets))
    for _ in range(MAX_SWEEPS):
        previous_weights = weights.copy()
        for i, (rows, values) in enumerate(columns):
            probs = sigmoid(log_odds[rows])
            gradient = values @ (targets[rows] - probs) - l2_penalty * weights[i]
            max_step = 1 / values.max(initial=1)
            step = np.clip(
                gradient / (values**2 @ (probs * (1 - probs)) + l2_penalty),
                -max_step,
                max_step,
            )
            step = max(step, -weights[i]) if i else step
            weights[i] += step
            log_odds[rows] += step * values
        if np.abs(weights - previous_weights).max() < 1e-3:
            break
    return float(weights[0]), weights[1:]
