"""Test the co-trained quality classifier on held-out labels."""

import numpy as np

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id
from tillhouse.llm.cotraining import (
    CoTrainingConfig,
    classify_quality,
    co_train,
    extract_view_features,
)
from tillhouse.llm.logistic import fit_logistic
from tillhouse.llm.queries import read_table


def test_held_out_accuracy_and_calibration(spark, large_dir):
    docs = read_table(spark, large_dir)
    labels = read_table(spark, large_dir, "labels")
    config = CoTrainingConfig(max_labelled=1000)
    features = extract_view_features(docs, config.metadata)
    model = co_train(features, labels.where("doc_id % 2 = 0"), config)
    assert all(count > config.per_exchange for count in model.taught.values())

    scores = model.score(features)
    assert scores.count() == docs.count()
    holdout = scores.join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    assert (holdout.kept == holdout.quality).mean() > 0.98
    assert abs(holdout.score.mean() - holdout.quality.mean()) < 0.02
    for score_col in ("content_score", "page_score"):
        assert (
            (holdout[score_col] - holdout.quality) ** 2
        ).mean() < 0.8 * holdout.quality.var()


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(20_000) < 1 / (1 + np.exp(-(features @ [2, -1] + 0.5)))
    model = fit_logistic(features, labels)
    np.testing.assert_allclose([*model.weights, model.bias], [2, -1, 0.5], atol=0.1)


def test_handles_edge_cases_and_empty_input(spark, odd, nothing):
    rows = [
        (7, 1),
        (7, 1),
        (5, 1),
        (9, 0),
        (6, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (99, 0),
    ]
    labels = spark.createDataFrame(rows, "doc_id bigint, quality int")
    config = CoTrainingConfig(exchanges=1)
    scored = collect_by_doc_id(classify_quality(odd, labels, config))
    assert scored.keys() == EDGE_CASE_TEXTS.keys() and all(
        0 < r.score < 1 for r in scored.values()
    )
    invalid_labels = labels.where("doc_id IN (2, 3, 99)")
    assert {
        row[1:3] for row in classify_quality(odd, invalid_labels, config).collect()
    } == {(0.5, True)}
    assert classify_quality(nothing, labels, config).collect() == []
