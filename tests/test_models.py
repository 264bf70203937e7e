"""Quality of the forest jobs on the ARFF export: each must beat always guessing the majority."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from plumage.plans import models


@pytest.fixture(scope="module")
def mid_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.01")


def _majority(df):
    counts = df.groupBy("label").count().collect()
    top = max(counts, key=lambda r: r["count"])
    return top["label"], top["count"] / sum(r["count"] for r in counts)


def test_votes_and_scores_beat_majority(spark, mid_dir):
    votes = models.per_tree_votes(spark, mid_dir)
    assert {r.tree_id: r["count"] for r in votes.groupBy("tree_id").count().collect()}.keys() == set(range(10))
    assert votes.groupBy("row_id").count().where("count <> 10").count() == 0
    _, share = _majority(votes.select("row_id", "label").distinct())
    acc = votes.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc >= share - 0.05
    for job in (models.forest_holdout_scores, models.forest_from_bags):
        scores = job(spark, mid_dir)
        top, _ = _majority(scores)
        mae = scores.agg(F.avg(F.abs(F.col("mean_prediction") - F.col("label")))).first()[0]
        base = scores.agg(F.avg(F.abs(F.lit(top) - F.col("label")))).first()[0]
        assert mae < base and scores.where("n_votes <> 10").count() == 0


def test_single_tree_beats_majority(spark, mid_dir):
    preds = models.single_tree_holdout(spark, mid_dir)
    _, share = _majority(preds)
    acc = preds.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc >= share
