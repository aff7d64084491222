"""Topic modeling of app feedback and complaints with latent Dirichlet allocation (LDA).

Training uses every word of every text. Feature hashing keeps the model size independent of the vocabulary size. Common
words are down-weighted rather than dropped, so a topic remains detectable as it becomes more frequent.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    get,
    lit,
    log,
    lower,
    nullif,
    regexp_extract_all,
    row_number,
    size,
    trunc,
)

from voltwarden.functions.aggregates import count_matching, percent
from voltwarden.functions.columns import alias_columns, fill_null
from voltwarden.functions.times import utc_day
from voltwarden.operators.combine import union_by_name
from voltwarden.session import materialize, run_concurrently
from voltwarden.sources import logs
from voltwarden.sources.changes import (
    epoch_time,
    filter_inserts_and_updates,
    get_latest_changes,
    text,
)

NO_TOPIC = -1

# The document frequency at which rare-word damping halves a word's weight.
RARE_WORD_DOC_FREQ = 10

# Most hashed features are unused. A larger prior, summed over all of them, would outweigh a small topic's own words.
WORD_PRIOR = 0.01

_NON_HAN_WORD_PATTERN = r"[\p{L}\p{N}\p{M}&&[^\p{IsHan}]]{2,}"
_HAN_BIGRAM_PATTERN = r"(?=(\p{IsHan}{2}))"


@dataclass(frozen=True)
class TopicSettings:
    """LDA hyperparameters. Every iteration of every random restart uses the full corpus."""

    topics: int = 6
    terms_per_topic: int = 8
    features: int = 1 << 15
    iterations: int = 30
    starts: int = 3
    seed: int = 1


def words(column: str) -> Column:
    """Tokenize a text column into lowercase words. Chinese has no spaces, so it is split into character bigrams."""
    lowered = lower(fill_null(column, ""))
    return concat(
        regexp_extract_all(lowered, lit(_NON_HAN_WORD_PATTERN), 0),
        regexp_extract_all(lowered, lit(_HAN_BIGRAM_PATTERN), 1),
    )


def user_texts(log_lines: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return deduplicated app feedback and complaints, each with its user-selected category."""
    feedback = logs.app_feedback(logs.deduplicate_lines(log_lines)).select(
        *alias_columns(
            source=lit("APP"),
            text_id=col("log_id").cast("string"),
            category="feedback_type",
            text="content",
        ),
        "vin",
        "submit_time",
    )
    fields = {
        "submit_time": epoch_time,
        "vin": text,
        "complaint_type": text,
        "description": text,
    }
    complaints = get_latest_changes(
        filter_inserts_and_updates(change_log), "safety_complaint", fields
    ).select(
        *alias_columns(
            source=lit("COMPLAINT"),
            text_id="complaint_id",
            category="complaint_type",
            text="description",
        ),
        "vin",
        "submit_time",
    )
    return (
        union_by_name(feedback, complaints)
        .withColumn("submit_date", utc_day("submit_time"))
        .drop("submit_time")
    )


@dataclass(frozen=True)
class TopicModel:
    """A fitted LDA pipeline and each topic's top ``terms``. Reuse it on new texts to keep results comparable."""

    stages: PipelineModel | None
    terms: list[str]

    def assign(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with its dominant ``topic`` and that topic's ``topic_weight`` and ``topic_terms``.

        Texts with no words are kept and assigned topic -1.
        """
        assigned = _with_dominant_topic(
            texts.withColumn("words", words("text")), self.stages
        )
        return assigned.select(
            *(name for name in texts.columns if name != "text"),
            "topic",
            "topic_weight",
            get(lit(self.terms).cast("array<string>"), "topic").alias("topic_terms"),
        )


def fit_topics(
    texts: DataFrame, settings: TopicSettings = TopicSettings()
) -> TopicModel:
    """Fit LDA on the ``text`` column. A single run may merge two topics, so the best of several restarts is kept."""
    tokenized = materialize(
        texts.select(array_distinct(words("text")).alias("words")).filter(
            size("words") > 0
        )
    )
    if tokenized.isEmpty():
        return TopicModel(None, [])
    hashing_tf = HashingTF(
        numFeatures=settings.features,
        binary=True,
        inputCol="words",
        outputCol="presence",
    )
    idf_model = IDF(inputCol="presence").fit(hashing_tf.transform(tokenized))
    weights = _compute_idf_weights(np.array(idf_model.docFreq), idf_model.numDocs)
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="presence", outputCol="features"
    )
    candidates = {}

    def fit_candidate(seed: int) -> None:
        lda = LDA(
            k=settings.topics,
            maxIter=settings.iterations,
            subsamplingRate=1.0,
            learningOffset=1.0,
            topicConcentration=WORD_PRIOR,
            optimizeDocConcentration=False,
            seed=seed,
        )
        model = Pipeline(stages=[hashing_tf.copy(), scaler.copy(), lda]).fit(tokenized)
        topic_words = _with_dominant_topic(tokenized, model).select(
            "topic", explode("words").alias("word")
        )
        counts = materialize(topic_words.groupBy("word", "topic").count())
        candidates[_log_likelihood(counts), seed] = model, counts

    run_concurrently(
        texts.sparkSession,
        [partial(fit_candidate, settings.seed + i) for i in range(settings.starts)],
    )
    model, counts = candidates[max(candidates)]
    return TopicModel(model, _get_top_terms(counts, settings))


def fit_and_assign_topics(
    texts: DataFrame, settings: TopicSettings = TopicSettings()
) -> DataFrame:
    """Fit a topic model on ``texts`` and assign a topic to each of them."""
    texts = materialize(texts)
    return fit_topics(texts, settings).assign(texts)


def _compute_idf_weights(doc_freq: np.ndarray, num_docs: int) -> np.ndarray:
    """Return squared IDF weights, damped for words too rare to link documents. No observed word gets zero weight."""
    idf = np.log10((num_docs + 2) / (doc_freq + 1))
    return idf**2 * doc_freq / (doc_freq + RARE_WORD_DOC_FREQ)


def _with_dominant_topic(
    tokenized: DataFrame, model: PipelineModel | None
) -> DataFrame:
    weights = (
        vector_to_array("topicDistribution") if model else array().cast("array<double>")
    )
    top_weight = nullif(array_max(weights), lit(0.0))
    topic = coalesce(array_position(weights, top_weight) - 1, lit(NO_TOPIC)).cast("int")
    scored = model.transform(tokenized) if model else tokenized
    return scored.withColumns({"topic": topic, "topic_weight": top_weight})


def _log_likelihood(counts: DataFrame) -> int:
    """Return the log-likelihood of words given their text's topic, rounded to remove partition-order float noise."""
    topic_stats = counts.groupBy("topic").agg(
        *alias_columns(size=F.sum("count"), own=F.sum(col("count") * log("count")))
    )
    return round(
        topic_stats.agg(F.sum(col("own") - col("size") * log("size"))).first()[0]
    )


def _get_top_terms(counts: DataFrame, settings: TopicSettings) -> list[str]:
    """Return each topic's top terms: words that are frequent in its texts and rare in other topics."""
    exclusivity = col("count") / F.sum("count").over(Window.partitionBy("word"))
    rank_window = Window.partitionBy("topic").orderBy(desc("score"), "word")
    ranked = counts.withColumn("score", col("count") * exclusivity**4).withColumn(
        "rank", row_number().over(rank_window)
    )
    top_terms = sorted(
        ranked.filter(col("rank") <= settings.terms_per_topic)
        .select("topic", "rank", "word")
        .collect()
    )
    return [
        " ".join(row.word for row in top_terms if row.topic == topic)
        for topic in range(settings.topics)
    ]


def compute_weekly_trends(texts_with_topic: DataFrame) -> DataFrame:
    """Count texts, complaints and distinct vehicles per week and topic, with each topic's share of the week's texts."""
    weekly_counts = (
        texts_with_topic.filter(col("submit_date").isNotNull())
        .groupBy(
            trunc("submit_date", "week").alias("week_start"), "topic", "topic_terms"
        )
        .agg(
            count("*").alias("text_cnt"),
            count_matching("source", "COMPLAINT").alias("complaint_cnt"),
            count_distinct("vin").alias("vehicle_cnt"),
        )
    )
    return weekly_counts.withColumn(
        "text_share",
        percent("text_cnt", F.sum("text_cnt").over(Window.partitionBy("week_start"))),
    )
