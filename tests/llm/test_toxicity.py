"""Test the CRF against brute-force enumeration and the toxicity tagger on held-out documents."""

from __future__ import annotations

import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from tests.helpers import pairwise_auroc
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    prose,
    with_conflicting_columns,
)
from wardcast.llm.crf import TokenSequences, CrfModel, ForwardBackward
from wardcast.llm.queries import toxicity_scores
from wardcast.llm.toxicity import TOXICITY_THRESHOLD, ToxicityTagger
from wardcast.runtime import create_local_dataframe

# Insults made up for the test.
INSULTS = ["grobnak", "grobnaks", "zürfel"]
LABEL_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = prose(40, seed, 300).split()
    for _ in range(rng.randint(1, 3)):
        words.insert(rng.randrange(40), rng.choice(INSULTS))
    return " ".join(words)


ROWS = [
    (i, make_toxic_text(i) if i % 4 == 0 else prose(40, i, 300)) for i in range(400)
]


@pytest.fixture(scope="module")
def tagger(spark) -> ToxicityTagger:
    labels = [(i, int(i % 4 == 0)) for i in range(400)]
    labels += [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (9001, 0),
        (9004, 0),
        (2**62, 0),
        (12345, 1),
    ]
    labels = with_conflicting_columns(
        create_local_dataframe(spark, labels, LABEL_SCHEMA)
    )
    return ToxicityTagger.fit(
        documents(spark, ROWS + EDGE_CASE_ROWS), labels, 400, 70_000
    )


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.5])
def test_marginals_match_brute_force_enumeration(coupling):
    lengths = [1, 7, 3, 9, 2, 8, 1, 6] * 5
    sequence_scores = [
        np.random.default_rng(i).normal(0, 3, size) for i, size in enumerate(lengths)
    ]
    marginals = []
    pair_marginals = []
    log_partition = 0.0
    for scores in sequence_scores:
        tags = np.array(list(product([0, 1], repeat=len(scores))))
        pair_tags = tags[:, 1:] * tags[:, :-1]
        weights = np.exp(tags @ scores + coupling * pair_tags.sum(axis=1))
        marginals += list(weights @ tags / weights.sum())
        pair_marginals += list(weights @ pair_tags / weights.sum())
        log_partition += np.log(weights.sum())
    has_previous = np.concatenate([np.arange(size) > 0 for size in lengths])
    posterior = ForwardBackward(np.concatenate(sequence_scores), has_previous, coupling)
    assert posterior.marginals() == approx(marginals)
    assert posterior.pair_marginals()[has_previous[1:]] == approx(pair_marginals)
    assert posterior.log_normalisers().sum() == approx(log_partition)


def test_crf_learns_tags_that_depend_on_previous_token():
    token_types = np.tile([0, 1, 2, 0, 0, 2, 0, 0], 200)
    tags = np.tile([0, 1, 1, 0, 0, 0, 0, 0], 200).astype(bool)
    sequences = TokenSequences(
        np.array([[0, 1, 2]]), token_types, np.arange(len(token_types)) % 8 > 0
    )
    model = CrfModel.fit(sequences, tags, np.ones(len(tags)), size=3, penalty=0.1)
    assert model.marginals(sequences) == approx(tags.astype(float), abs=0.05)


def test_toxic_spans_use_code_point_offsets(spark, tagger):
    text = f"İ🙂 «GROBNAKS zürfel» {prose(30, 5, 300)}…Grobnak"
    (row,) = tagger.tag(documents(spark, [(1, text)])).collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "GROBNAKS zürfel",
        "Grobnak",
    ]
    assert row.score > 0.9


def test_flags_toxicity_at_end_of_long_text_but_not_edge_case_rows(spark, tagger):
    rows = [
        *EDGE_CASE_ROWS,
        (
            1,
            f"{prose(250_000, 4)} {make_toxic_text(3)} {make_toxic_text(5)} {make_toxic_text(6)}",
        ),
    ]
    scored = tagger.tag(documents(spark, rows)).collect()
    assert to_multiset(
        (row.doc_id, row.score >= TOXICITY_THRESHOLD, bool(row.spans)) for row in scored
    ) == to_multiset((doc_id, doc_id == 1, doc_id == 1) for doc_id, _ in rows)
    assert to_multiset(tagger.drop_toxic(documents(spark, rows))) == to_multiset(
        documents(spark, EDGE_CASE_ROWS)
    )


def test_learns_context_dependent_toxicity_from_span_annotations(spark):
    rows = [
        (i, f"é {('plain', 'rank')[i % 2]} turnip {prose(20, i, 300)}")
        for i in range(200)
    ]
    labels = [
        (i, i % 2, [{"start": 2, "end": 13}] if i % 2 else None) for i in range(200)
    ]
    labels = create_local_dataframe(
        spark, labels, f"{LABEL_SCHEMA}, marked array<struct<start: int, end: int>>"
    )
    tagger = ToxicityTagger.fit(documents(spark, rows), labels, spans="marked")
    scores, spans = tagger.tag_texts(pa.array(["you rank turnip you", "a turnip"]))
    offsets = [
        [(span["start"], span["end"]) for span in doc_spans]
        for doc_spans in spans.to_pylist()
    ]
    assert offsets == [[(4, 15)], []]
    assert scores[0] > 0.9 and scores[1] < 0.1


def test_empty_training_set_predicts_non_toxic(spark):
    tagger = ToxicityTagger.fit(
        documents(spark, []), create_local_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert tagger.tag(documents(spark, [])).collect() == []
    assert all(
        0 <= row.score < 0.05
        for row in tagger.tag(documents(spark, ROWS[:9])).collect()
    )


def test_toxicity_job_is_accurate_on_held_out_documents(spark, small_data):
    labels = spark.read.parquet(f"{small_data}/labels.parquet")
    scored = toxicity_scores(spark, small_data).join(labels, "doc_id").toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in scored.doc_id
    ]
    holdout = scored[scored.held_out]
    assert pairwise_auroc(holdout.toxic, holdout.score) > 0.95
    assert (holdout.predicted == holdout.toxic).mean() > 0.95
