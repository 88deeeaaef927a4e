"""Test that results are unchanged after partial shuffle output loss, as in an executor failure."""

from __future__ import annotations

import pytest

from tests.llm.helpers import documents, prose
from wardcast.llm.bpe import ByteBpe
from wardcast.llm.chat import format_windows
from wardcast.llm.decontamination import measure_contamination
from wardcast.llm.exact_duplicates import mark_copies
from wardcast.llm.frames import load_or_build_table, resolve_tokenizer_path
from wardcast.llm.inverted_index import InvertedIndex
from wardcast.llm.queries import BPE_FILE
from wardcast.llm.repeated_passages import RepeatedPassages

ROWS = [(i, f"{prose(25, i % 7)} {prose(i % 30, i % 60)}") for i in range(120)]
ROWS += [(200 + doc_id, text) for doc_id, text in ROWS[::3]]
TURN_EXPRESSIONS = [
    "doc_id % 9 AS conv_id",
    "doc_id AS turn",
    "'assistant' AS role",
    "text",
]
OPERATORS = {
    "bpe": lambda df: ByteBpe.load(
        df.sparkSession, resolve_tokenizer_path(BPE_FILE)
    ).round_trip(df),
    "chat": lambda df: format_windows(
        df.selectExpr(*TURN_EXPRESSIONS), resolve_tokenizer_path(BPE_FILE)
    ),
    "copies": mark_copies,
    "leaks": lambda df: measure_contamination(
        InvertedIndex.build(df),
        df.filter("doc_id < 3").selectExpr("doc_id AS item_id", "text"),
    ),
    "passages": lambda df: RepeatedPassages.find(df).occurrences(),
}


class MapOutputTracker:
    """Wrapper around Spark's JVM ``MapOutputTracker``, which tracks shuffle map outputs."""

    def __init__(self, spark):
        spark_env = spark._jsc.sc().env()
        self._tracker = spark_env.mapOutputTracker()
        self._holder = spark_env.blockManager().blockManagerId()

    def counts(self) -> dict[int, int]:
        """Return the number of available map outputs for each shuffle ID."""
        shuffle_ids = map(
            int, self._tracker.shuffleStatuses().keys().mkString(" ").split()
        )
        return {
            shuffle_id: self._tracker.getNumAvailableOutputs(shuffle_id)
            for shuffle_id in shuffle_ids
        }

    def lose_every_other(self, shuffle_id: int, n_outputs: int) -> None:
        """Unregister every other map output so Spark recomputes it when it is next needed."""
        for map_index in range(0, n_outputs, 2):
            self._tracker.unregisterMapOutput(shuffle_id, map_index, self._holder)


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_results_are_unchanged_after_partial_shuffle_loss(spark, operator):
    tracker = MapOutputTracker(spark)
    result_df = operator(documents(spark, ROWS))
    previous_max_id = max(tracker.counts(), default=-1)
    expected = sorted(result_df.collect())
    new_shuffles = {
        shuffle_id: count
        for shuffle_id, count in tracker.counts().items()
        if shuffle_id > previous_max_id
    }
    for shuffle_id, count in new_shuffles.items():
        tracker.lose_every_other(shuffle_id, count)
    counts_after_loss = tracker.counts()
    assert sorted(result_df.collect()) == expected
    assert any(
        count > counts_after_loss.get(shuffle_id, count)
        for shuffle_id, count in tracker.counts().items()
    )


def test_reuses_completed_table_and_preserves_incomplete_attempt(spark, tmp_path):
    load_or_build_table(spark, str(tmp_path), lambda: spark.range(1))
    (tmp_path / "attempt-1" / "_SUCCESS").unlink()
    assert (
        load_or_build_table(spark, str(tmp_path), lambda: spark.range(2)).count() == 2
    )
    assert load_or_build_table(spark, str(tmp_path), pytest.fail).count() == 2
    assert spark.read.parquet(str(tmp_path / "attempt-1")).count() == 1
