from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries, ragged
from tallyhouse.llm.ordinal import fit_ordinal
from tallyhouse.llm.quality import (
    CLEAN,
    JUNK,
    TOXIC,
    fit_quality_model,
    grade_documents,
    filter_by_quality,
    ratings_from_labels,
)
from tallyhouse.llm.text_features import extract_text_features
from tests.helpers import make_df, rows
from tests.llm import corpora

RATINGS_SCHEMA = "doc_id long, grade int"


def test_ordinal_fit_recovers_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 6)) < 0.4
    weights = np.array([2.0, -1.0, 0.5, 0, 0, 0])
    thresholds = np.array([-1.0, 0.5, 2.5])
    ratings = np.array([1, 2, 4, 5])[
        np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    ]
    model = fit_ordinal(
        features.nonzero()[1],
        ragged.lengths_to_bounds(features.sum(1)),
        ratings,
        max_features=6,
        ridge=0.1,
    )
    assert model.grades.tolist() == [1, 2, 4, 5]
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)
    assert model.scores(np.arange(6), np.arange(7)) == pytest.approx(weights, abs=0.1)


def test_held_out_accuracy(spark, data_dir):
    larger_data_dir = str(Path(data_dir).with_name("sf0.1"))
    docs_df = queries.read(spark, larger_data_dir, "documents")
    ratings_df = ratings_from_labels(queries.read(spark, larger_data_dir, "labels"))
    model = fit_quality_model(docs_df, ratings_df.filter("doc_id % 4 != 0"))
    held_out = grade_documents(
        docs_df.join(ratings_df.filter("doc_id % 4 = 0"), "doc_id"), model
    ).collect()

    def mean_for_grade(column, grade):
        return np.mean([row[column] for row in held_out if row.grade == grade])

    assert (
        mean_for_grade("keep", CLEAN) >= 0.99
        and mean_for_grade("keep", JUNK) <= 0.03
        and mean_for_grade("keep", TOXIC) <= 0.1
    )
    for grade, tolerance in {TOXIC: 0.25, JUNK: 0.1, CLEAN: 0.1}.items():
        assert mean_for_grade("expected_grade", grade) == pytest.approx(
            grade, abs=tolerance
        )


def test_maps_labels_to_grades(spark):
    flags = [(1, 0), (1, None), (0, 0), (1, 1), (0, 1), (None, 1), (None, 0)]
    labels_df = make_df(
        spark,
        "doc_id long, quality int, toxic int",
        [(i, *pair) for i, pair in enumerate(flags)],
    )
    grades = [row.grade for row in ratings_from_labels(labels_df).collect()]
    assert grades == [CLEAN, CLEAN, JUNK, TOXIC, TOXIC, TOXIC, None]


def test_stem_features_generalize_to_unseen_word_forms():
    # The toxic word is synthetic and has a different suffix in every training example.
    texts = [
        f"{corpora.generate_text(i, 40)} {'snarf' if i % 2 else 'plumb'}{i}"
        for i in range(200)
    ]
    ratings = np.array([CLEAN, TOXIC] * 100)
    model = fit_ordinal(
        *extract_text_features(pa.array(texts)), ratings, max_features=64, ridge=0.1
    )
    toxic_score, clean_score = model.scores(
        *extract_text_features(pa.array(["so snarfish", "so plumbish"]))
    )
    assert toxic_score < model.thresholds[0] < clean_score


def test_edge_case_rows_and_ratings(spark):
    # The spam text is synthetic.
    rated_docs = [
        (100 + i, corpora.generate_text(i, 80) + " BUY!!! NOW!!!" * 40 * (i % 2))
        for i in range(60)
    ]
    grades = [(doc_id, JUNK if doc_id % 2 else CLEAN) for doc_id, _ in rated_docs]
    ratings_df = make_df(
        spark,
        RATINGS_SCHEMA,
        [
            *grades,
            (101, CLEAN),
            (None, JUNK),
            (3, None),
            (0, JUNK),
            (8, CLEAN),
            (999, 7),
        ],
    )
    docs = rated_docs + corpora.make_edge_case_documents()
    df = corpora.with_clashing_columns(
        corpora.table(spark, docs), "score", "keep", "grade"
    )
    model = fit_quality_model(df, ratings_df)
    result = grade_documents(df, model).collect()

    assert model.grades.tolist() == [JUNK, CLEAN]
    assert [row.doc_id for row in result] == [doc_id for doc_id, _ in docs]
    assert [row.keep for row in result[:60]] == [grade == CLEAN for _, grade in grades]
    assert [row.expected_grade for row in result] == pytest.approx(
        [JUNK + row.tail_probability for row in result]
    )
    corpora.assert_extra_columns_preserved(result)
    filtered_rows = filter_by_quality(df, model).collect()
    assert [(row.doc_id, row.score) for row in filtered_rows] == [
        (row.doc_id, "mine") for row in result if row.keep
    ]


@pytest.mark.parametrize(
    ("grades", "outcome"), [([], (None, None, True)), ([(1, JUNK)], (JUNK, 0.0, False))]
)
def test_fewer_than_two_grades(spark, grades, outcome):
    docs_df = corpora.table(spark, [(1, "some words")])
    graded_df = grade_documents(
        docs_df, fit_quality_model(docs_df, make_df(spark, RATINGS_SCHEMA, grades))
    )
    assert rows(graded_df.select("expected_grade", "tail_probability", "keep")) == [
        outcome
    ]


@pytest.mark.parametrize("bound", ["max_examples", "max_example_bytes"])
def test_training_sample_respects_size_limit(spark, bound):
    docs_df = corpora.table(spark, [(i, "word") for i in range(50)])
    limit = (
        3
        if bound == "max_examples"
        else 3 * extract_text_features(pa.array(["word"]))[0].nbytes
    )
    model = fit_quality_model(
        docs_df,
        make_df(spark, RATINGS_SCHEMA, [(i, i) for i in range(50)]),
        **{bound: limit},
    )
    assert len(model.grades) == 3


def test_query_grades_every_document_with_monotonic_tail_probabilities(
    spark, small_dir
):
    result = queries.quality_grades(spark, small_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(
        doc_id for doc_id, _ in corpora.load_documents(small_dir)
    )
    for row in result:
        assert 0 <= row.tail_probability <= row.not_toxic_probability <= 1
        assert row.expected_grade == pytest.approx(
            row.tail_probability + row.not_toxic_probability
        )
