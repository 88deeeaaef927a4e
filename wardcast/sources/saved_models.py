"""Load an earlier study's saved models from the model exchange table.

Each row defines one model according to its ``kind``: 'linear' (``weights``), 'forest' or 'boosted'
(``nodes``), or 'network' (one hidden layer of ReLU ``units``). Each includes ``background`` rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardcast.functions.columns import union_all
from wardcast.models.base import CompactModel
from wardcast.models.logistic import LinearModel
from wardcast.models.network import NetworkModel
from wardcast.models.trees import LEAF, TreeModel, Trees
from wardcast.runtime import checkpoint_to_parquet

# Maximum number of model parameters in a single broadcast.
MAX_PARAMETERS = 20_000_000
_PARAMETER_COUNT_SQL = """size(weights) + 9 * size(nodes) + size(flatten(units.in_weights))
    + size(flatten(background))"""


@dataclass(frozen=True)
class SavedModel:
    """A model and the background rows used as the baseline for its explanations."""

    model: CompactModel
    background: np.ndarray


def map_model_batches(
    models_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    limit: int = MAX_PARAMETERS,
) -> DataFrame:
    """Apply ``transform`` to batches of models small enough to broadcast and union the results.

    With multiple batches, each result is checkpointed eagerly so its models can be released.
    """
    batches, remaining_capacity = [[]], limit
    for name, n_params in sorted(
        models_df.selectExpr("model", _PARAMETER_COUNT_SQL).collect()
    ):
        if n_params > remaining_capacity and batches[-1]:
            batches, remaining_capacity = [*batches, []], limit
        batches[-1].append(name)
        remaining_capacity -= n_params
    if len(batches) == 1:
        return transform(models_df)
    return union_all(
        checkpoint_to_parquet(transform(models_df.filter(col("model").isin(batch))))
        for batch in batches
    )


def read_saved_models(
    models_df: DataFrame, limit: int = MAX_PARAMETERS
) -> dict[str, SavedModel]:
    """Load the models keyed by name, after checking that they fit within the broadcast limit."""
    n_params = models_df.selectExpr(f"sum({_PARAMETER_COUNT_SQL})").first()[0] or 0
    if n_params > limit:
        raise ValueError(
            f"{n_params} parameters exceed {limit}; load fewer models at a time"
        )
    return {
        row["model"]: _decode_saved_model(row)
        for row in models_df.toArrow().sort_by("model").to_pylist()
    }


def read_models(models_df: DataFrame) -> dict[str, CompactModel]:
    """Load the models as ``read_saved_models`` does, without the background rows."""
    return {name: saved.model for name, saved in read_saved_models(models_df).items()}


def _decode_saved_model(row: dict) -> SavedModel:
    background = np.array(row["background"])
    if row["kind"] == "linear":
        model = LinearModel(np.array(row["weights"]), row["intercept"])
    elif row["kind"] == "forest":
        model = TreeModel(_decode_trees(row["nodes"]), is_boosted=False)
    elif row["kind"] == "boosted":
        model = TreeModel(
            _decode_trees(row["nodes"]), is_boosted=True, intercept=row["intercept"]
        )
    elif row["kind"] == "network":
        bias, in_weights, out_weights = (
            np.array([unit[field] for unit in row["units"]])
            for field in ("bias", "in_weights", "out_weight")
        )
        weights = [
            in_weights.reshape(-1, background.shape[1]).T.copy(),
            out_weights[:, None],
        ]
        model = NetworkModel(weights, [bias, np.array([row["intercept"]])])
    else:
        raise ValueError(
            f"Model {row['model']!r} is of the unknown kind {row['kind']!r}"
        )
    return SavedModel(model, background)


def _decode_trees(nodes: list[dict]) -> Trees:
    node_index = {(node["tree_no"], node["node_no"]): i for i, node in enumerate(nodes)}

    def get_child_indices(field: str) -> np.ndarray:
        return np.array(
            [node_index.get((node["tree_no"], node[field]), 0) for node in nodes], int
        )

    def get_field_values(field: str, default: float) -> np.ndarray:
        values = [default if node[field] is None else node[field] for node in nodes]
        return np.array(values, type(default))

    return Trees(
        roots=np.array(
            [i for (_, node_no), i in sorted(node_index.items()) if node_no == 0], int
        ),
        left=get_child_indices("left_no"),
        right=get_child_indices("right_no"),
        feature=get_field_values("feature_no", LEAF),
        threshold=get_field_values("threshold", 0.0),
        value=get_field_values("leaf_value", 0.0),
        cover=get_field_values("cover", 0.0),
        gain=np.zeros(len(nodes)),
    )
