"""Training sets, per-fit samples, and partitioning of training rows into blocks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, lit, pmod

from wardcast.functions.arrays import to_list_array, to_matrix
from wardcast.functions.columns import random_bits
from wardcast.functions.draws import resample
from wardcast.operators.ordering import BUCKET, running_sums
from wardcast.operators.splitting import FOLDS, sample_rows, stratified_folds
from wardcast.runtime import checkpoint, settle_worker, task_slots

MIN_BLOCK_ROWS = 16_384
# Block size grows by up to this factor before the block count exceeds ``MANY_BLOCKS``.
BLOCK_GROWTH = 4
MANY_BLOCKS = 1024
PILOT_ROWS = 4096
# A pass exceeds ``FEW_TASKS`` tasks per lane only once each task holds this many blocks.
TASK_BLOCKS = 16
FEW_TASKS = 24


@dataclass
class Block:
    """A bounded, pseudo-random subset of the training rows, as arrays sorted by ``row_id``.

    ``before`` and ``sizes`` hold per-fold row counts for preceding blocks and for all blocks; only
    resampling needs them. ``shared`` caches derived data for reuse across fits.
    """

    number: int
    row_ids: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    features: np.ndarray | None
    before: np.ndarray | None = None
    sizes: np.ndarray | None = None
    shared: dict = field(default_factory=dict)


@dataclass(frozen=True)
class Sample:
    """The training rows for one fit: all rows, all but one fold, or a bootstrap resample.

    A resample is identified by its random key. A fit is evaluated on its held-out fold, or on all
    rows if it has none.
    """

    held_out: int | None = None
    resample_key: tuple[int, ...] | None = None

    def _stretch(self, block: Block) -> tuple[np.ndarray, int, int]:
        """Return the block's weights, the total weight of preceding blocks, and the sample size."""
        fold_mask = np.arange(len(block.sizes)) != self.held_out
        offset = int(block.before[fold_mask].sum())
        size = int(block.sizes[fold_mask].sum())
        weights = fold_mask[block.folds].astype(np.int64)
        if self.resample_key is not None:
            (offset,), (weights,) = resample(
                weights, offset, size, np.array([size]), self.resample_key
            )
        return weights, offset, size

    def weights(self, block: Block) -> np.ndarray:
        """Return the number of times each row of the block occurs in the sample."""
        if self.resample_key is None:
            return (block.folds != self.held_out).astype(np.int64)
        return self._stretch(block)[0]

    def examples(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the features, labels and weights of the block's sampled rows."""
        weights = self.weights(block)
        return (
            block.features[weights > 0],
            block.labels[weights > 0],
            weights[weights > 0],
        )

    def class_weights(self, block: Block) -> np.ndarray:
        """Return the block's sample-weighted counts of negatives and positives."""
        return np.bincount(block.labels, self.weights(block), minlength=2)

    def bags(self, block: Block, count: int, seed: int) -> np.ndarray:
        """Return the block's weights in ``count`` full-size bootstrap resamples of this sample."""
        weights, offset, size = self._stretch(block)
        return resample(weights, offset, size, np.full(count, size), (seed,))[1]


class TrainingSet:
    """Rows with a unique ``row_id``, a 0/1 ``label`` and ``features`` with no missing values.

    When ``n_folds`` is greater than 1, the rows also have a zero-based ``fold``.
    """

    def __init__(
        self, rows: DataFrame, n_folds: int = 1, block_rows: int = MIN_BLOCK_ROWS
    ) -> None:
        fold = col("fold") if n_folds > 1 else lit(0).alias("fold")
        self.rows = rows.select("row_id", "label", fold, "features")
        self.spark = rows.sparkSession
        self.n_folds = n_folds
        self.block_rows = block_rows

    @classmethod
    def in_folds(
        cls, rows: DataFrame, n_folds: int = FOLDS, block_rows: int = MIN_BLOCK_ROWS
    ) -> TrainingSet:
        """Assign stratified folds and checkpoint them for reuse by all subsequent fits."""
        folds_df = stratified_folds(rows.select("row_id", "label", "features"), n_folds)
        return cls(checkpoint(folds_df), n_folds, block_rows)

    @cached_property
    def _shape(self) -> Row:
        stats = self.rows.selectExpr(
            "count(*) AS n_rows",
            "count_if(label = 0) AS n_negative",
            "count_if(label = 1) AS n_positive",
            "max(size(features)) AS n_features",
        ).first()
        if not stats.n_rows or stats.n_negative + stats.n_positive < stats.n_rows:
            raise ValueError(
                "Training needs at least one row, and every label to be 0 or 1"
            )
        return stats

    @property
    def class_sizes(self) -> tuple[int, int]:
        """The negative and positive row counts."""
        return self._shape.n_negative, self._shape.n_positive

    @property
    def n_rows(self) -> int:
        """The number of rows."""
        return self._shape.n_rows

    @property
    def n_features(self) -> int:
        """The length of ``features``."""
        return self._shape.n_features

    @property
    def n_blocks(self) -> int:
        """The block count. It depends only on the data, so fits are reproducible on any cluster."""
        max_blocks = ceil(self.n_rows / self.block_rows)
        return max(min(max_blocks, MANY_BLOCKS), ceil(max_blocks / BLOCK_GROWTH))

    def fold_samples(self) -> list[Sample]:
        """Return one cross-validation sample per held-out fold."""
        if self.n_folds < 2:
            raise ValueError("These rows have no folds; use TrainingSet.in_folds")
        return [Sample(fold) for fold in range(self.n_folds)]

    @cached_property
    def _pilot(self) -> pa.Table:
        return sample_rows(self.rows, PILOT_ROWS).toArrow()

    def pilot(self, sample: Sample) -> np.ndarray:
        """Sample feature rows outside the held-out fold for choosing thresholds and landmarks."""
        return to_matrix(self._pilot["features"])[
            self._pilot["fold"].to_numpy() != sample.held_out
        ]

    def blocks(
        self, count: int, n_lanes: int = 1, for_resampling: bool = False, span: int = 1
    ) -> DataFrame:
        """Serialize the rows into ``count`` blocks and replicate each to ``n_lanes`` partitions.

        Lanes are replicas that let different fits process a block in parallel. Each partition
        holds consecutive blocks of one ``lane``, each as a pickled ``payload``, and covers
        ``span`` values of ``part``.
        """
        rows = self.rows.withColumn(
            "block", pmod(random_bits("row_id", "block", 0), count)
        )
        schema = "block long, payload binary"
        if for_resampling:
            grouped = rows.groupBy("block").cogroup(
                self._fold_offsets(rows).groupBy("block")
            )
            df = grouped.applyInArrow(
                lambda tbl, offsets: _serialize_block(tbl, offsets), schema
            )
        else:
            df = rows.groupBy("block").applyInArrow(
                lambda tbl: _serialize_block(tbl), schema
            )
        n_parts = count_parts(count)
        partition_id = expr(f"int(part div {span} * {n_lanes} + lane)")
        return (
            df.withColumn("part", expr(f"block * {n_parts} div {count}"))
            .withColumn("lane", expr(f"explode(sequence(0, {n_lanes - 1}))"))
            .repartitionById(ceil(n_parts / span) * n_lanes, partition_id)
            .sortWithinPartitions("block")
        )

    def _fold_offsets(self, rows: DataFrame) -> DataFrame:
        cols = [f"fold_{fold}" for fold in range(self.n_folds)]
        counts = (
            expr(f"count_if(fold = {fold}) AS {name}") for fold, name in enumerate(cols)
        )
        counts_df = rows.groupBy(col("block").alias("number")).agg(*counts)
        counts_df = counts_df.withColumn(BUCKET, expr(f"number div {MANY_BLOCKS}"))
        return running_sums(counts_df, [], col("number"), cols).selectExpr(
            "number AS block",
            f"array({', '.join(f'{name}_running - {name}' for name in cols)}) AS before",
            f"array({', '.join(f'{name}_total' for name in cols)}) AS sizes",
        )

    def lanes_for(self, n_fits: int, n_blocks: int) -> int:
        """Return the number of lanes needed to fill the task slots, at most one per fit."""
        return min(n_fits, max(1, task_slots(self.spark) // n_blocks))

    def weighted(
        self, weight_fns: Sequence[Callable[[Block], np.ndarray]]
    ) -> DataFrame:
        """Return the rows once per ``fit``, with ``weights`` from that fit's weight function.

        Each function returns one row of weights per tree or model. Training rows whose weights
        are all zero are dropped.
        """
        n_lanes = self.lanes_for(len(weight_fns), self.n_blocks)

        def apply_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, lane, block in deserialize_blocks(batches):
                for fit in range(lane, len(weight_fns), n_lanes):
                    weights = np.atleast_2d(weight_fns[fit](block)).T
                    has_weight = weights.any(axis=1)
                    yield pa.record_batch(
                        {
                            "fit": np.full(has_weight.sum(), fit, np.int32),
                            "row_id": block.row_ids[has_weight],
                            "label": block.labels[has_weight],
                            "features": to_list_array(block.features[has_weight]),
                            "weights": to_list_array(
                                weights[has_weight].astype(np.int8)
                            ),
                        }
                    )

        schema = "fit int, row_id long, label int, features array<double>, weights array<tinyint>"
        return self.blocks(self.n_blocks, n_lanes, for_resampling=True).mapInArrow(
            apply_weights, schema
        )


def count_parts(n_blocks: int) -> int:
    """Return the number of parts per lane. Above ``MANY_BLOCKS``, parts can hold several blocks."""
    return max(min(n_blocks, MANY_BLOCKS), ceil(n_blocks / TASK_BLOCKS))


def parts_per_task(n_blocks: int) -> int:
    """Return the parts per task in a pass. Like the block count, it depends only on the data."""
    n_parts = count_parts(n_blocks)
    return min(ceil(n_parts / FEW_TASKS), TASK_BLOCKS * n_parts // n_blocks)


def _serialize_block(rows: pa.Table, offsets: pa.Table | None = None) -> pa.Table:
    rows = rows.sort_by("row_id")
    block = Block(
        rows["block"][0].as_py(),
        rows["row_id"].to_numpy().astype(np.int64),
        rows["label"].to_numpy().astype(np.int32),
        rows["fold"].to_numpy(),
        to_matrix(rows["features"]),
    )
    if not np.isfinite(block.features).all():
        raise ValueError(
            "Training features must be complete and finite; clean the rows first"
        )
    if offsets is not None:
        block.before, block.sizes = (
            to_matrix(offsets["before"])[0],
            to_matrix(offsets["sizes"])[0],
        )
    return pa.table({"block": [block.number], "payload": [pickle.dumps(block)]})


def deserialize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, Block]]:
    """Yield (part, lane, block) for each row of ``TrainingSet.blocks``."""
    for batch in batches:
        for part, lane, payload in zip(batch["part"], batch["lane"], batch["payload"]):
            yield part.as_py(), lane.as_py(), pickle.loads(payload.as_buffer())
    settle_worker()
