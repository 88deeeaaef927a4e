"""The k-nearest-neighbours classifier, whose fitted model is a DataFrame of the training rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    col,
    expr,
    lit,
    transform,
    when,
)

from wardcast.models.base import Classifier, Model, Trial
from wardcast.models.training import Block, TrainingSet
from wardcast.operators.neighbours import EXACT, SearchConfig, find_nearest_neighbours
from wardcast.runtime import create_local_dataframe


@dataclass(frozen=True)
class NearestNeighbours(Classifier):
    """Classifies by a vote of ``k`` neighbours, with 'uniform' or inverse 'distance' weights."""

    k: int = 5
    weights: str = "uniform"
    search: SearchConfig = EXACT

    def __post_init__(self) -> None:
        if self.weights not in ("uniform", "distance"):
            raise ValueError(
                f"weights must be 'uniform' or 'distance', not {self.weights!r}"
            )

    def fit(self, train: TrainingSet) -> NeighbourModel:
        train_df = train.rows.selectExpr(
            "row_id", "features", "array(2D * label - 1) AS offers"
        )
        return NeighbourModel(train_df, self.k, self.weights, self.search)

    @classmethod
    def score_trials(
        cls, train: TrainingSet, trials: Sequence[Trial], labels_only: bool = False
    ) -> DataFrame:
        """Score all trials with one k-NN join, using the largest ``k`` and one ``need`` per sample."""
        samples = list(dict.fromkeys(trial.sample for trial in trials))

        def get_sample_weights(block: Block) -> np.ndarray:
            return np.array([sample.weights(block) for sample in samples])

        # ``offers`` holds the row's weight in each sample, negated if its label is 0.
        offers_sql = "transform(weights, weight -> nullif(weight * (2D * label - 1), 0D)) AS offers"
        train_df = train.weighted([get_sample_weights]).selectExpr(
            "row_id", "features", offers_sql
        )
        held_out = lit([sample.held_out for sample in samples]).cast("array<int>")
        eval_sample_ids = transform(
            held_out, lambda fold, idx: when(fold.isNull() | (fold == col("fold")), idx)
        )
        query_df = train.rows.withColumn("needs", array_compact(eval_sample_ids)).drop(
            "fold"
        )

        k = max(trial.settings.k for trial in trials)
        search = min(
            (trial.settings.search for trial in trials), key=lambda cfg: cfg.tolerance
        )
        trial_rows = [
            (
                samples.index(trial.sample),
                trial_id,
                trial.settings.k,
                trial.settings.weights,
            )
            for trial_id, trial in enumerate(trials)
        ]
        trials_df = create_local_dataframe(
            train.spark, trial_rows, "need int, trial int, _k int, _weights string"
        )
        knn_df = find_nearest_neighbours(query_df, train_df, k, search).join(
            broadcast(trials_df), "need"
        )
        return _aggregate_votes(knn_df).drop("row_id")


@dataclass(frozen=True)
class NeighbourModel(Model):
    """A fitted k-NN model: the training rows, with labels encoded as +1 or -1."""

    voters: DataFrame
    k: int
    weights: str
    search: SearchConfig

    def score(self, df: DataFrame) -> DataFrame:
        knn_df = find_nearest_neighbours(
            df.withColumn("needs", lit([0])), self.voters, self.k, self.search
        )
        knn_df = knn_df.withColumn("neighbour_ids", col("neighbours.donor_id"))
        return _aggregate_votes(
            knn_df.withColumns({"_k": lit(self.k), "_weights": lit(self.weights)})
        )


def _aggregate_votes(knn_df: DataFrame) -> DataFrame:
    """Aggregate the first ``_k`` votes; a neighbour votes once per occurrence in the sample."""
    votes = "flatten(transform(neighbours, voter -> array_repeat(voter, int(abs(voter.value)))))"
    weight = """CASE
        WHEN _weights = 'uniform' THEN 1D
        WHEN _ballots[0].distance = 0 THEN double(ballot.distance = 0)
        ELSE 1 / sqrt(ballot.distance) END"""

    def sum_weights(condition: str) -> str:
        return f"aggregate(_ballots, 0D, (sum, ballot) -> sum + IF({condition}, {weight}, 0))"

    score = f"coalesce(try_divide({sum_weights('ballot.value > 0')}, {sum_weights('true')}), 0D)"
    return (
        knn_df.withColumn("_ballots", expr(f"slice({votes}, 1, _k)"))
        .withColumn("score", expr(score))
        .withColumn("prediction", expr("int(score > 0.5)"))
        .drop("need", "neighbours", "_ballots", "_k", "_weights")
    )
