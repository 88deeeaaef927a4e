"""Test the per-block partial sums used to compute a Newton step."""

from __future__ import annotations

import numpy as np
import pytest
from pytest import approx

from tests.helpers import make_ring_data
from wardcast.models import newton


def test_packed_triangular_hessian_gives_same_step_as_full_hessian():
    x, labels = make_ring_data(200)
    design = np.column_stack([x, np.ones(len(x))])
    coefs = np.zeros(6)
    loss = newton._SoftplusLoss(
        lambda block: (x, labels, np.ones(len(x))), np.zeros(5), 0.0
    )
    sums = loss.derivatives(coefs, None, {})
    assert len(sums) == 2 + 6 + 6 * 7 // 2
    hessian = design.T @ design / 4 + np.diag([1, 1, 1, 1, 1, 0])
    expected_step = np.linalg.solve(hessian, (labels - 0.5) @ design)
    assert newton._newton_step(coefs, 1.0, sums)[2] == approx(expected_step, abs=1e-7)


def minimise_locally(x: np.ndarray, labels: np.ndarray, **options) -> np.ndarray:
    solver = newton.minimize(
        lambda block: (x, labels, np.ones(len(x))), 10.0, **options
    )
    response = None
    while True:
        try:
            request = solver.send(response)
        except StopIteration as stop:
            return np.append(*stop.value)
        response = request.finish(request.measure(None, {}))


@pytest.mark.parametrize("hinge", [False, True])
def test_projecting_batched_sums_matches_projecting_rows(hinge, monkeypatch):
    x, labels = make_ring_data(300)
    x = x**2
    basis = np.random.default_rng(0).normal(size=(5, 3))
    expected = minimise_locally(x @ basis, labels, hinge=hinge)
    monkeypatch.setattr(newton, "RUN_CELLS", 100)
    assert minimise_locally(x, labels, hinge=hinge, basis=basis) == approx(
        expected, abs=1e-7
    )
