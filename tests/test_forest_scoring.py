"""Test that a DataFrame-backed forest produces the same scores as its broadcast equivalent."""

from __future__ import annotations

from pytest import approx

from tests.helpers import make_feature_df, make_ring_data
from wardcast.models.forest import RandomForest
from wardcast.models.training import TrainingSet


def test_scoring_does_not_explode_rows_per_tree(spark, capsys, monkeypatch):
    monkeypatch.setattr("wardcast.models.forest.BUNDLE_BYTES", 2000)
    monkeypatch.setattr("wardcast.operators.tiles.RUN_PARTITIONS", 2)
    x, labels = make_ring_data(300)
    df = make_feature_df(spark, x, label=labels)
    model = RandomForest(trees=3, subtree_rows=250).fit_table(TrainingSet(df))
    scored_df = model.score(df)
    scored_df.explain()
    assert model.crown and "Generate explode" not in capsys.readouterr().out
    scores = scored_df.toPandas().sort_values("row_id").score.to_list()
    assert scores == approx(model.compact_if_small().probabilities(x), abs=1e-12)
