"""The ten model families in a study, with their default hyperparameters and search grids."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from wardcast.models.base import Classifier
from wardcast.models.bayes import NaiveBayes
from wardcast.models.boosting import AdaBoost, GradientBoosting, NewtonBoosting
from wardcast.models.forest import DecisionTree, RandomForest
from wardcast.models.logistic import LogisticRegression
from wardcast.models.network import NeuralNetwork
from wardcast.models.svm import SupportVectorMachine
from wardcast.models.voting import NearestNeighbours

Families = Mapping[str, Classifier]
# Values to try per hyperparameter; candidates are enumerated with the first one varying slowest.
Grid = Mapping[str, Sequence]

FAMILIES: Families = {
    "logistic_regression": LogisticRegression(),
    "random_forest": RandomForest(),
    "svm": SupportVectorMachine(),
    "decision_tree": DecisionTree(),
    "knn_classifier": NearestNeighbours(),
    "gradient_boosting": GradientBoosting(),
    "neural_network": NeuralNetwork(),
    "naive_bayes": NaiveBayes(),
    "adaboost": AdaBoost(),
    "newton_boosting": NewtonBoosting(),
}

# Hyperparameter search grids for a study.
_TREE_GRID = {"depth": (None, 10, 20, 30), "min_split": (2, 5, 10)}
_BOOSTING_GRID = {
    "rate": (0.01, 0.1, 0.2),
    "depth": (3, 5, 7),
    "rounds": (100, 200, 300),
}
GRIDS: Mapping[str, Grid] = {
    "logistic_regression": {"C": (0.01, 0.1, 1, 10, 100)},
    "decision_tree": _TREE_GRID,
    "random_forest": _TREE_GRID | {"trees": (100, 200, 300)},
    "svm": {
        "C": (0.1, 1, 10, 100),
        "gamma": (1, 0.1, 0.01, 0.001),
        "kernel": ("rbf", "linear"),
    },
    "knn_classifier": {"k": (3, 5, 7, 9), "weights": ("uniform", "distance")},
    "gradient_boosting": _BOOSTING_GRID,
    "newton_boosting": _BOOSTING_GRID,
    "neural_network": {
        "activation": ("tanh", "relu"),
        "l2": (0.0001, 0.001, 0.01),
        "layers": ((50,), (100,), (50, 50)),
        "solver": ("sgd", "adam"),
    },
    "naive_bayes": {"smoothing": (1e-9, 1e-8, 1e-7)},
    "adaboost": {"rate": (0.01, 0.1, 1), "rounds": (50, 100, 200)},
}


def families(*names: str) -> Families:
    """Return the named model families with their default hyperparameters."""
    if unknown := set(names) - set(FAMILIES):
        raise ValueError(
            f"Unknown families {sorted(unknown)}; choose from {list(FAMILIES)}"
        )
    return {name: FAMILIES[name] for name in names}
