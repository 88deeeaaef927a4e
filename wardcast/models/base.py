"""Base classes and scoring helpers for classifiers and fitted models."""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wardcast.functions.arrays import to_matrix
from wardcast.functions.columns import union_all
from wardcast.models.training import Sample, TrainingSet
from wardcast.runtime import checkpoint_to_parquet, ensure_parallelism

OUTPUTS = "score double, prediction int"
# Maximum serialized size of the trial models in a single broadcast.
BROADCAST_BYTES = 128 << 20


class Model(ABC):
    """A fitted classifier."""

    @abstractmethod
    def score(self, rows: DataFrame) -> DataFrame:
        """Replace ``features`` with ``score``, ``prediction`` and any model-specific columns."""

    def importances(self, n_features: int) -> np.ndarray | None:
        """Return each feature's normalized gain or signed weight, or None if neither applies."""
        return None

    def inputs(self, n_features: int) -> np.ndarray:
        """Return the indices of the features that can affect the output."""
        return np.arange(n_features)


class CompactModel(Model):
    """A model of bounded size. It is broadcast, so scoring needs no shuffle."""

    output_schema: ClassVar[str] = OUTPUTS

    @abstractmethod
    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of the feature matrix."""

    def labels(self, x: np.ndarray) -> np.ndarray:
        """Return whether each row of the feature matrix is predicted positive."""
        return self.probabilities(x) > 0.5

    def outputs(self, x: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the columns of ``output_schema``."""
        score = self.probabilities(x)
        return {"score": score, "prediction": (score > 0.5).astype(np.int32)}

    def score(self, rows: DataFrame) -> DataFrame:
        def score_batch(
            model: CompactModel, passthrough: pa.RecordBatch, x: np.ndarray
        ):
            yield passthrough, model.outputs(x)

        return map_features(rows, self, score_batch, self.output_schema)


@dataclass(frozen=True)
class Trial:
    """A single fit: a classifier's hyperparameters and the sample to train on."""

    settings: Classifier
    sample: Sample = Sample()


class Classifier(ABC):
    """The hyperparameters of a classifier family, as a frozen dataclass."""

    @abstractmethod
    def fit(self, train: TrainingSet) -> Model:
        """Fit a model on all training rows."""

    @classmethod
    @abstractmethod
    def score_trials(
        cls, train: TrainingSet, trials: Sequence[Trial], labels_only: bool = False
    ) -> DataFrame:
        """Fit all trials together and score each trial's evaluation rows.

        Returns ``trial`` (the index into ``trials``), ``label``, ``score`` and ``prediction``.
        With ``labels_only``, an implementation may skip work that only improves ``score``.
        """


class CompactClassifier(Classifier):
    """A classifier whose model size is bounded regardless of the number of training rows."""

    @classmethod
    @abstractmethod
    def fit_trials(
        cls, train: TrainingSet, trials: Sequence[Trial], labels_only: bool = False
    ) -> list[CompactModel]:
        """Fit all trials together."""

    def fit(self, train: TrainingSet) -> CompactModel:
        return self.fit_trials(train, [Trial(self)])[0]

    @classmethod
    def score_trials(
        cls, train: TrainingSet, trials: Sequence[Trial], labels_only: bool = False
    ) -> DataFrame:
        held_out = [trial.sample.held_out for trial in trials]

        def score_batch(
            models: list[tuple[int, CompactModel]],
            passthrough: pa.RecordBatch,
            x: np.ndarray,
        ):
            folds = passthrough["fold"].to_numpy()
            for trial_id, model in models:
                eval_indices = np.flatnonzero(
                    (folds == held_out[trial_id]) | (held_out[trial_id] is None)
                )
                trial_ids = np.full(len(eval_indices), trial_id, np.int32)
                yield passthrough.take(eval_indices), {
                    "trial": trial_ids
                } | model.outputs(x[eval_indices])

        def score_group(models: list[tuple[int, CompactModel]]) -> DataFrame:
            scored_df = map_features(
                train.rows.drop("row_id"), models, score_batch, f"trial int, {OUTPUTS}"
            )
            return scored_df.drop("fold")

        groups = _split_for_broadcast(
            list(enumerate(cls.fit_trials(train, trials, labels_only)))
        )
        if len(groups) == 1:
            return score_group(groups[0])
        return union_all(checkpoint_to_parquet(score_group(group)) for group in groups)


def _split_for_broadcast(items: list) -> list[list]:
    """Recursively halve the list until each group is a single item or fits ``BROADCAST_BYTES``."""
    midpoint = len(items) // 2
    if not midpoint or len(pickle.dumps(items)) <= BROADCAST_BYTES:
        return [items]
    return _split_for_broadcast(items[:midpoint]) + _split_for_broadcast(
        items[midpoint:]
    )


def any_resampled(trials: Sequence[Trial]) -> bool:
    """Return whether any trial trains on resampled data."""
    return any(trial.sample.resample_key is not None for trial in trials)


def map_features(
    rows: DataFrame,
    state: object,
    apply: Callable[..., Iterator[tuple[pa.RecordBatch, dict]]],
    added: str,
) -> DataFrame:
    """Broadcast size-bounded ``state`` and call ``apply(state, passthrough columns, feature matrix)``.

    For each batch, ``apply`` yields pairs of passthrough rows and values for the ``added`` columns.
    """
    broadcast_state = rows.sparkSession.sparkContext.broadcast(state)
    added_schema = StructType.fromDDL(added)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = to_matrix(batch["features"])
            for passthrough, values in apply(
                broadcast_state.value, batch.drop_columns("features"), x
            ):
                columns = passthrough.columns + [
                    values[name] for name in added_schema.names
                ]
                yield pa.record_batch(
                    columns, passthrough.schema.names + added_schema.names
                )

    schema = StructType(rows.drop("features").schema.fields + added_schema.fields)
    return ensure_parallelism(rows).mapInArrow(process_batches, schema)


def score_all(models: Mapping[str, Model], rows: DataFrame) -> DataFrame:
    """Score the rows with each model, adding its name as ``model``. Compact models share one scan."""
    compact_models = {
        name: model for name, model in models.items() if isinstance(model, CompactModel)
    }

    def score_batch(
        models_by_name: dict[str, CompactModel],
        passthrough: pa.RecordBatch,
        x: np.ndarray,
    ):
        for name, model in models_by_name.items():
            yield passthrough, {"model": pa.repeat(name, len(x))} | model.outputs(x)

    compact_scores = map_features(
        rows, compact_models, score_batch, f"model string, {OUTPUTS}"
    )
    other_scores = (
        model.score(rows).withColumn("model", lit(name)).select(*compact_scores.columns)
        for name, model in models.items()
        if name not in compact_models
    )
    return union_all([compact_scores, *other_scores])
