"""Grade document quality with an ordinal regression on hashed text features, trained on ratings.

Spark draws a bounded sample of rated documents and extracts their features, the model is fitted on
that sample, and every document is then scored on its full text without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exp,
    length,
    lit,
    when,
    xxhash64,
)

from tallyhouse.llm.documents import unique_column_name, limit_arrow_batch_size, text
from tallyhouse.llm.ordinal import OrdinalModel, fit_ordinal
from tallyhouse.llm.staging import workspace
from tallyhouse.llm.text_features import extract_text_features
from tallyhouse.llm.texts import Texts, map_in_batches

# TOXIC must be the lowest grade: each additional toxic word lowers the score, which a middle grade cannot model.
TOXIC, JUNK, CLEAN = range(3)

_FEATURE_DTYPE = np.dtype("<i4")


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Map 0/1 ``quality`` and ``toxic`` labels to a ``grade`` per ``doc_id``: `TOXIC`, non-toxic `JUNK`, or `CLEAN`.

    A null ``toxic`` is treated as 0. A non-toxic row with a null ``quality`` gets a null grade.
    """
    grade = (
        when(col("toxic") > 0, TOXIC)
        .when(col("quality") <= 0, JUNK)
        .when(col("quality") > 0, CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    *,
    max_examples: int = 20_000,
    max_example_bytes: int = 2**25,
    max_features: int = 512,
    ridge: float = 0.03,
) -> OrdinalModel:
    """Fit a model on the documents with a numeric ``grade`` in ``ratings``, using each document's lowest grade.

    Rows with a null id or grade are ignored. The model needs at least two distinct grades to learn anything.

    Args:
        max_examples: Maximum number of training documents. They are sampled by id hash and read in full.
        max_example_bytes: Memory budget for the sample's features. The sample is truncated to fit.
        max_features: Maximum number of hashed features that get a weight.
        ridge: L2 regularization strength.
    """

    @arrow_udf("binary")
    def extract_features(column: pa.Array) -> pa.Array:
        return map_in_batches(_serialize_features, column)

    sample_order = [xxhash64("doc_id"), col("doc_id")]
    min_grades = (
        ratings.select("doc_id", "grade")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    sampled_grades = (
        min_grades.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    sample = (
        limit_arrow_batch_size(docs)
        .select("doc_id", text().alias("text"))
        .join(broadcast(sampled_grades), "doc_id")
    )
    with workspace() as stage:
        featurized = sample.select(
            "doc_id", "grade", extract_features("text").alias("features")
        )
        examples = stage(
            featurized.groupBy("doc_id", "grade").agg(
                F.min("features").alias("features")
            )
        )
        sizes = (
            examples.select("doc_id", length("features").alias("size"))
            .orderBy(*sample_order)
            .limit(max_examples)
        )
        cumulative_sizes = sizes.withColumn(
            "so_far", F.sum("size").over(Window.orderBy(*sample_order))
        )
        within_budget = cumulative_sizes.filter(col("so_far") <= max_example_bytes)
        training_table = (
            examples.join(broadcast(within_budget), "doc_id", "semi")
            .toArrow()
            .sort_by("doc_id")
        )

    blobs = Texts.of(training_table["features"].combine_chunks())
    features = blobs.data.view(_FEATURE_DTYPE)
    bounds = blobs.bounds // _FEATURE_DTYPE.itemsize
    return fit_ordinal(
        features,
        bounds,
        training_table["grade"].to_numpy(),
        max_features=max_features,
        ridge=ridge,
    )


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    *,
    min_grade: float = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``score``, ``expected_grade``, ``tail_probability`` (P(grade >= ``min_grade``)) and ``keep`` columns.

    A document is kept if its tail probability is at least ``min_probability``. Null text is treated as
    empty. Rows are graded independently, so duplicate rows and null ids pass through. A model fitted on
    no examples gives a null grade and probability, and keeps every row.
    """
    score = col("score")
    grades = model.grades.tolist()
    grade_steps = zip(np.diff(model.grades).tolist(), grades[1:])
    lowest_grade = lit(grades[0] if grades else None)
    expected_grade = sum(
        (step * tail_probability(model, score, grade) for step, grade in grade_steps),
        lowest_grade,
    )
    tail_prob = tail_probability(model, score, min_grade)
    return (
        limit_arrow_batch_size(docs)
        .withColumn("score", _score_column(model))
        .withColumns(
            {
                "expected_grade": expected_grade.cast("double"),
                "tail_probability": tail_prob,
                "keep": _meets_threshold(tail_prob, min_probability),
            }
        )
    )


def filter_by_quality(
    docs: DataFrame,
    model: OrdinalModel,
    *,
    min_grade: float = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that `grade_documents` marks as ``keep``, without adding columns."""
    score_col = unique_column_name(docs, "score")
    should_keep = _meets_threshold(
        tail_probability(model, col(score_col), min_grade), min_probability
    )
    return (
        limit_arrow_batch_size(docs)
        .withColumn(score_col, _score_column(model))
        .filter(should_keep)
        .drop(score_col)
    )


def tail_probability(model: OrdinalModel, score: Column, grade: float) -> Column:
    """Return the probability that a document with the given ``score`` has at least the given ``grade``."""
    if not len(model.grades):
        return lit(None).cast("double")
    cutpoints = [-np.inf, *model.thresholds.tolist(), np.inf]
    return 1 / (1 + exp(cutpoints[np.searchsorted(model.grades, grade)] - score))


def _score_column(model: OrdinalModel) -> Column:
    @arrow_udf("double")
    def quality_score(column: pa.Array) -> pa.Array:
        return map_in_batches(
            lambda texts: pa.array(model.scores(*extract_text_features(texts))), column
        )

    return quality_score.asNondeterministic()(text())


def _meets_threshold(tail_prob: Column, min_probability: float) -> Column:
    return coalesce(tail_prob >= min_probability, lit(True))


def _serialize_features(column: pa.Array) -> pa.Array:
    features, bounds = extract_text_features(column)
    return Texts(
        features.astype(_FEATURE_DTYPE).view(np.uint8), bounds * _FEATURE_DTYPE.itemsize
    ).to_arrow()
