"""Assign rows to cohorts, splits and folds. Rows are identified by a unique ``row_id``."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from wardcast.functions.columns import quoted, random_bits
from wardcast.operators.ordering import rank_at_random, rank_by_id
from wardcast.runtime import SEED

TRAIN, INTERNAL, EXTERNAL = SPLITS = ("train", "internal", "external")
TEST_FRACTION = 0.3
FOLDS = 5


@dataclass(frozen=True)
class Sites:
    """The site codes of a study. A study site in neither cohort is only profiled and cleaned."""

    study: tuple[int, ...] = (0, 1, 2, 3)
    internal: tuple[int, ...] = (3,)
    external: tuple[int, ...] = (0, 1)
    column: str = "source"

    def __post_init__(self) -> None:
        if overlap := set(self.internal) & set(self.external):
            raise ValueError(
                f"Sites {sorted(overlap)} cannot be both internal and external"
            )

    def in_study(self) -> Column:
        """Return a predicate matching rows from study sites."""
        return col(quoted(self.column)).isin(list(self.study))

    def is_internal(self) -> Column:
        """Return a predicate matching rows from model development sites."""
        return col(quoted(self.column)).isin(list(self.internal))

    def is_external(self) -> Column:
        """Return a predicate matching rows from sites used only for external validation."""
        return col(quoted(self.column)).isin(list(self.external))


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(col("split") == split)


def split_by_site(df: DataFrame, sites: Sites = Sites()) -> DataFrame:
    """Keep internal and external rows, add ``cohort`` and drop the site so it is not a feature."""
    cohort = when(sites.is_internal(), INTERNAL).otherwise(EXTERNAL)
    cohorts_df = df.filter(sites.is_internal() | sites.is_external())
    return cohorts_df.withColumn("cohort", cohort).drop(sites.column)


def shuffle(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``shuffle_no``, a reproducible random permutation of 0 to n - 1."""
    ranked_df = rank_at_random(df, [], "shuffle", seed)
    return ranked_df.withColumnRenamed("rank", "shuffle_no").drop("group_size")


def allocate_train_counts(
    class_sizes: dict[int, int], test_fraction: float
) -> dict[int, int]:
    """Allocate training rows to classes by largest remainder, breaking ties by lowest label."""
    total = sum(class_sizes.values())
    n_train = total - ceil(total * Fraction(str(test_fraction)))
    counts = {label: n_train * size // total for label, size in class_sizes.items()}
    by_remainder = sorted(
        counts, key=lambda label: (-(n_train * class_sizes[label] % total), label)
    )
    for label in by_remainder[: n_train - sum(counts.values())]:
        counts[label] += 1
    return counts


def stratified_split(
    cohorts_df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Replace ``cohort`` with ``split``, holding out an exact fraction per internal 0/1 class."""
    internal_df = cohorts_df.filter(col("cohort") == INTERNAL).drop("cohort")
    train_counts = allocate_train_counts(
        dict(internal_df.groupBy("label").count().collect()), test_fraction
    )
    n_train = when(col("label") == 1, train_counts.get(1, 0)).otherwise(
        train_counts.get(0, 0)
    )
    assigned_df = (
        rank_at_random(internal_df, ["label"], "holdout", seed)
        .withColumn("split", when(col("rank") < n_train, TRAIN).otherwise(INTERNAL))
        .drop("rank", "group_size")
    )
    external_df = cohorts_df.filter(col("cohort") == EXTERNAL).withColumnRenamed(
        "cohort", "split"
    )
    return assigned_df.unionByName(external_df)


def stratified_folds(df: DataFrame, n_folds: int = FOLDS) -> DataFrame:
    """Add ``fold``, dividing each class evenly into contiguous folds in ``row_id`` order."""
    fold = expr(f"int(rank * {n_folds} div group_size)")
    return rank_by_id(df, ["label"]).withColumn("fold", fold).drop("rank", "group_size")


def sample_rows(df: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample ``size`` rows without replacement, in random order, using a per-task top-k."""
    return df.orderBy(random_bits("row_id", "draw", seed), "row_id").limit(size)
