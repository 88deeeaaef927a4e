"""Run many iterative fits with shared passes over the data.

A study runs about two thousand fits, and running them sequentially would scan the training rows
once per iteration of every fit. Instead, each fit is a generator that yields a request for the
next aggregate it needs, such as a gradient or a histogram. One Spark aggregation serves all
pending requests, so the longest fit determines the number of scans. Only model-sized aggregates
leave the executors.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Generator, Iterator, Sequence
from dataclasses import dataclass
from math import ceil
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardcast.models.training import (
    Block,
    TrainingSet,
    count_parts,
    parts_per_task,
    deserialize_blocks,
)
from wardcast.runtime import checkpoint

# Maximum number of partial sums merged by one task, or collected without a shuffle.
FAN_IN = 64
RESULTS = "fit long, part long, result binary"


@dataclass(frozen=True)
class SumRequest:
    """A request to sum ``measure(block, memo)`` over all blocks and apply ``finish`` to the total.

    ``memo`` is the fit's cache for that block. It may revert to its state after the last
    ``CacheRequest``. Set ``is_lossy`` if merging loses information, as with sketches; tasks then
    emit a separate partial sum for each part.
    """

    measure: Callable[[Block, dict], np.ndarray]
    finish: Callable[[np.ndarray], Any] = np.asarray
    is_lossy: bool = False


@dataclass(frozen=True)
class CacheRequest:
    """A request to run ``update(block, memo)`` and persist the caches instead of raw features."""

    update: Callable[[Block, dict], Any]


Fit = Callable[[], Generator[SumRequest | CacheRequest, Any, Any]]


def run_fits(
    train: TrainingSet,
    fits: Sequence[Fit],
    for_resampling: bool,
    min_blocks: int = 1,
    min_lanes: int = 1,
) -> list:
    """Run the fits to completion and return their results in order.

    Set ``min_blocks`` for algorithms that would behave differently on a single block. Set
    ``min_lanes`` to limit task memory for algorithms that cache per-row values.
    """
    n_blocks = max(train.n_blocks, min_blocks)
    parts = count_parts(n_blocks)
    span = parts_per_task(n_blocks)
    lanes = max(train.lanes_for(len(fits), ceil(parts / span)), min_lanes)
    blocks = train.blocks(n_blocks, lanes, for_resampling, span)
    if n_blocks == 1:
        results = _run_single_block(blocks, lanes, fits)
    else:
        results = _run_in_passes(blocks, lanes, parts, span, fits)
    return [results[fit] for fit in range(len(fits))]


def _result_batch(fit: int, part: int, result: Any) -> pa.RecordBatch:
    return pa.record_batch(
        {"fit": [fit], "part": [part], "result": [pickle.dumps(result)]}
    )


def _run_single_block(blocks: DataFrame, lanes: int, fits: Sequence[Fit]) -> dict:
    """Run each lane's fits to completion in one task, since a single block needs no shuffle."""

    def run_to_completion(fit: Fit, block: Block) -> Any:
        generator, memo, response = fit(), {}, None
        while True:
            try:
                request = generator.send(response)
            except StopIteration as stop:
                return stop.value
            if isinstance(request, SumRequest):
                response = request.finish(request.measure(block, memo))
            else:
                request.update(block, memo)

    def run_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, lane, block in deserialize_blocks(batches):
            for fit in range(lane, len(fits), lanes):
                yield _result_batch(fit, part, run_to_completion(fits[fit], block))

    results = blocks.mapInArrow(run_partition, RESULTS).collect()
    return {row.fit: pickle.loads(row.result) for row in results}


def _run_in_passes(
    blocks: DataFrame, lanes: int, parts: int, span: int, fits: Sequence[Fit]
) -> dict:
    generators = {i: fit() for i, fit in enumerate(fits)}
    responses = dict.fromkeys(generators)
    requests = {}
    results = {}
    blocks = blocks.persist()
    try:
        while True:
            for fit, response in responses.items():
                try:
                    requests[fit] = generators[fit].send(response)
                except StopIteration as stop:
                    results[fit] = stop.value
                    requests.pop(fit, None)
            if not requests:
                return results
            if sums := {
                fit: request
                for fit, request in requests.items()
                if isinstance(request, SumRequest)
            }:
                responses = _sum_pass(blocks, lanes, parts, span, sums)
            else:
                # Defer caching until all active fits request it, so blocks are rewritten only once.
                stale_blocks, blocks = (
                    blocks,
                    _run_cache_pass(blocks, lanes, dict(requests)).persist(),
                )
                stale_blocks.unpersist()
                responses = dict.fromkeys(requests)
    finally:
        blocks.unpersist()


def _sum_pass(
    blocks: DataFrame, lanes: int, parts: int, span: int, sums: dict[int, SumRequest]
) -> dict:
    """Compute the sums with one scan and a tree aggregation, in fixed order for reproducibility."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for part, lane, block in deserialize_blocks(batches):
            for fit in (fit for fit in measure_fns if fit % lanes == lane):
                partial_sum = measure_fns[fit](block, block.shared.pop(fit, {}))
                totals[fit, part // span] = (
                    totals.get((fit, part // span), 0) + partial_sum
                )
        return (
            _result_batch(fit, part, total) for (fit, part), total in totals.items()
        )

    span = 1 if any(request.is_lossy for request in sums.values()) else span
    parts = ceil(parts / span)
    measure_fns = {fit: request.measure for fit, request in sums.items()}
    finalizers = {fit: request.finish for fit, request in sums.items()}
    partials_df = blocks.mapInArrow(compute_partial_sums, RESULTS)
    if parts * len(sums) <= FAN_IN:
        totals = dict.fromkeys(sums, 0)
        for row in sorted(partials_df.collect(), key=lambda row: row.part):
            totals[row.fit] += pickle.loads(row.result)
        return {fit: finalizers[fit](total) for fit, total in totals.items()}
    while parts > FAN_IN:
        partials_df, parts = _merge_partial_sums(partials_df, {}), ceil(parts / FAN_IN)
    return {
        row.fit: pickle.loads(row.result)
        for row in _merge_partial_sums(partials_df, finalizers).collect()
    }


def _merge_partial_sums(
    partials_df: DataFrame, finalizers: dict[int, Callable]
) -> DataFrame:
    def merge_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        fit = group["fit"][0].as_py()
        part = group["part"][0].as_py()
        total = sum(
            pickle.loads(partial_sum.as_buffer()) for partial_sum in group["result"]
        )
        return pa.table(
            _result_batch(
                fit, part // FAN_IN, finalizers[fit](total) if finalizers else total
            )
        )

    keyed_df = partials_df.withColumn("group", expr(f"part div {FAN_IN}"))
    return keyed_df.groupBy("fit", "group").applyInArrow(merge_group, RESULTS)


def _run_cache_pass(
    blocks: DataFrame, lanes: int, requests: dict[int, CacheRequest]
) -> DataFrame:
    def update_caches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, lane, block in deserialize_blocks(batches):
            for fit in (fit for fit in requests if fit % lanes == lane):
                requests[fit].update(block, block.shared.setdefault(fit, {}))
            block.features = None
            payload = pickle.dumps(block)
            yield pa.record_batch(
                {"part": [part], "lane": [lane], "payload": [payload]}
            )

    return checkpoint(
        blocks.mapInArrow(update_caches, "part long, lane long, payload binary")
    )
