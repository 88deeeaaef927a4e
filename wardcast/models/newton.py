"""Newton's method for L2-penalised margin losses, as a fit generator for ``passes.run_fits``.

Each iteration costs one pass over the data, and it converges in a few iterations where gradient
methods need hundreds. The hinge loss is approximated by a softplus whose temperature is annealed
until the duality gap shows that the hinge objective is near its minimum.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np

from wardcast.functions.arrays import iter_batch_slices, logistic
from wardcast.models.passes import SumRequest
from wardcast.models.training import Block

MAX_STEPS = 1000
LOGISTIC_TOLERANCE = 1e-10
HINGE_TOLERANCE = 2e-3
COOLING = 0.4
SHORTER_STEPS = np.append(0.5 ** np.arange(1, 50), 0)
# Process rows in batches of about this many values to avoid copying a wide block in full.
RUN_CELLS = 1 << 17

# Returns a block's design matrix, 0/1 labels and row weights.
Examples = Callable[[Block], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class _SoftplusLoss:
    """Softplus of ``target`` minus the signed margin: logistic loss at 0, smoothed hinge at 1.

    ``centre`` is subtracted from each row to keep the Hessian well conditioned.
    """

    examples: Examples
    centre: np.ndarray
    target: float
    temperature: float = 1.0

    def _runs(self, block: Block, memo: dict) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (centred rows with an intercept column, -1/+1 labels, weights)."""
        if "examples" not in memo:
            memo["examples"] = self.examples(block)
        x, labels, weights = memo["examples"]
        for batch in iter_batch_slices(len(x), x.shape[1] + 1, RUN_CELLS):
            design = np.empty((batch.stop - batch.start, x.shape[1] + 1))
            np.subtract(x[batch], self.centre, out=design[:, :-1])
            design[:, -1] = 1
            yield design, 2.0 * labels[batch] - 1, weights[batch].astype(float)

    def derivatives(self, at: np.ndarray, block: Block, memo: dict) -> np.ndarray:
        """Return the loss, duality gap from smoothing, gradient and Hessian's lower triangle."""
        loss = 0.0
        gap = 0.0
        gradient = np.zeros(len(at))
        hessian = np.zeros((len(at), len(at)))
        for design, signs, weights in self._runs(block, memo):
            violation = (self.target - signs * (design @ at)) / self.temperature
            tail_prob = logistic(-np.abs(violation))
            loss += weights @ np.logaddexp(0, violation)
            gap += weights @ (np.abs(violation) * tail_prob)
            gradient -= (signs * weights * logistic(violation)) @ design
            has_curvature = tail_prob > 1e-12
            scaled = design if has_curvature.all() else design[has_curvature]
            scaled *= np.sqrt(weights * tail_prob * (1 - tail_prob))[
                has_curvature, None
            ]
            hessian += scaled.T @ scaled
        hessian = hessian[np.tri(len(at), dtype=bool)] / self.temperature
        return np.concatenate(
            [self.temperature * np.array([loss, gap]), gradient, hessian]
        )

    def along(
        self, at: np.ndarray, step: np.ndarray, block: Block, memo: dict
    ) -> np.ndarray:
        """Return the loss at each line search step size in ``SHORTER_STEPS``."""
        losses = np.zeros(len(SHORTER_STEPS))
        for design, signs, weights in self._runs(block, memo):
            margins = signs * (design @ at) + np.outer(
                SHORTER_STEPS, signs * (design @ step)
            )
            losses += (
                np.logaddexp(0, (self.target - margins) / self.temperature) @ weights
            )
        return self.temperature * losses


def _block_median(examples: Examples, block: Block, memo: dict) -> np.ndarray:
    """Return column medians of the block's first 100 rows and a count of 1, or zeros if empty."""
    x = memo.setdefault("examples", examples(block))[0]
    return (
        np.append(np.median(x[:100], axis=0), 1) if len(x) else np.zeros(x.shape[1] + 1)
    )


def _l2_penalty(coefficients: np.ndarray) -> np.ndarray:
    return (coefficients[..., :-1] ** 2).sum(axis=-1) / 2


def _newton_step(
    at: np.ndarray, c: float, sums: np.ndarray, mixing: np.ndarray | None = None
) -> tuple:
    """Return the objective, smoothing gap, Newton step and squared Newton decrement.

    The squared decrement is twice the predicted decrease in the objective. ``mixing`` maps the
    coefficients ``at`` to coefficients of the columns that ``sums`` was computed over.
    """
    n_columns = len(at if mixing is None else mixing)
    gradient = c * sums[2 : 2 + n_columns]
    hessian = np.empty((n_columns, n_columns))
    lower = np.tri(n_columns, dtype=bool)
    hessian[lower] = hessian.T[lower] = c * sums[2 + n_columns :]
    if mixing is not None:
        gradient = gradient @ mixing
        hessian = mixing.T @ hessian @ mixing
    penalty_mask = np.append(np.ones(len(at) - 1), 0)
    gradient += penalty_mask * at
    hessian += np.diag(penalty_mask + 1e-13 * np.diag(hessian) + 1e-12 * c)
    step = -np.linalg.solve(hessian, gradient)
    return c * sums[0] + _l2_penalty(at), c * sums[1], step, -gradient @ step


def minimize(
    examples: Examples,
    c: float,
    *,
    hinge: bool = False,
    basis: np.ndarray | None = None,
) -> Generator[SumRequest, tuple, tuple[np.ndarray, float]]:
    """Minimise ``|weights|^2 / 2 + c * summed loss`` over weights and an unpenalised intercept.

    If ``basis`` is given, the weights apply to ``x @ basis``. The projection is applied to the
    aggregated sums rather than to each row.
    """

    def to_column_space(point: np.ndarray) -> np.ndarray:
        return point if mixing is None else mixing @ point

    def request_step(point: np.ndarray) -> SumRequest:
        finalizer = partial(_newton_step, point, c, mixing=mixing)
        return SumRequest(partial(loss.derivatives, to_column_space(point)), finalizer)

    mixing = None
    if basis is not None:
        mixing = np.pad(basis, (0, 1))
        mixing[-1, -1] = 1
    medians = yield SumRequest(partial(_block_median, examples))
    loss = _SoftplusLoss(examples, medians[:-1] / max(medians[-1], 1), float(hinge))
    coef = np.zeros(len(medians) if mixing is None else mixing.shape[1])
    objective, gap, step, decrement_sq = yield request_step(coef)
    for _ in range(MAX_STEPS):
        if not hinge and decrement_sq <= LOGISTIC_TOLERANCE * c:
            coef = coef + step
            break
        if hinge and gap + decrement_sq <= HINGE_TOLERANCE * objective + 1e-9 * c:
            break
        if hinge and decrement_sq <= gap / 4:
            loss = replace(loss, temperature=loss.temperature * COOLING)
            objective, gap, step, decrement_sq = yield request_step(coef)
            continue
        candidate = yield request_step(coef + step)
        if not candidate[0] <= objective * (1 + 1e-12):
            losses = yield SumRequest(
                partial(loss.along, to_column_space(coef), to_column_space(step))
            )
            scaled_steps = np.outer(SHORTER_STEPS, step)
            step = scaled_steps[
                np.argmin(c * losses + _l2_penalty(coef + scaled_steps))
            ]
            candidate = yield request_step(coef + step)
        coef = coef + step
        objective, gap, step, decrement_sq = candidate
    else:
        raise ArithmeticError(
            f"No convergence in {MAX_STEPS} steps; scale the features"
        )
    return coef[:-1], float(coef[-1] - to_column_space(coef)[:-1] @ loss.centre)
