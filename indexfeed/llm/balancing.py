"""Solve for data mixture sampling rates with a distributed Newton method on the entropy balancing dual.

Given the Lagrange multipliers of the share constraints, each source's multiplier has a closed form. Source data
therefore stays on the executors, and only a linear system with one row per share is collected to the driver. Capped
rates no longer depend on the multipliers and do not contribute to the Hessian. The line search evaluates many step
sizes in a single pass, so each iteration is one job.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexfeed.llm.arrays import lengths_to_row_indices, ranges
from indexfeed.storage import materialize

_TOLERANCE = 1e-7
# An L2 penalty on the multipliers ensures the dual has a minimum even if the target shares are infeasible.
_RIDGE = 1e-6
_STEP_SIZES = 2.0 ** np.arange(-30, 11)


@dataclass(frozen=True)
class _Sources:
    """A batch of sources with one row per source and one column per cell, padded with zero-token cells."""

    targets: np.ndarray
    tokens: np.ndarray
    features: np.ndarray
    places: tuple[np.ndarray, np.ndarray]

    @staticmethod
    def of(batch: pa.RecordBatch, share_count: int) -> "_Sources":
        counts = pc.list_value_length(batch["cells"]).to_numpy()
        cells = batch["cells"].flatten()
        indices = (lengths_to_row_indices(counts), ranges(0, counts))
        shape = (len(counts), counts.max())
        tokens = np.zeros(shape)
        features = np.zeros((*shape, share_count))
        tokens[indices] = cells.field("tokens").to_numpy()
        features[indices] = (
            cells.field("cell")
            .field("features")
            .flatten()
            .to_numpy()
            .reshape(len(cells), share_count)
        )
        return _Sources(batch["target"].to_numpy(), tokens, features, indices)

    def rates(self, multipliers: np.ndarray, max_rate: float) -> np.ndarray:
        """Compute the exponentially tilted sampling rates that meet each source's token target.

        Assuming the ``k`` cells with the largest tilts are capped determines a source's multiplier. An incorrect
        ``k`` overestimates the token count, so the correct multiplier is the maximum over all ``k``.
        """
        tilts = self.features @ multipliers
        order = np.argsort(-tilts, axis=1, kind="stable")
        tokens, sorted_tilts = (
            np.take_along_axis(values, order, axis=1) for values in (self.tokens, tilts)
        )
        remaining_target = self.targets[:, None] - max_rate * (
            np.cumsum(tokens, axis=1) - tokens
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            log_tail_mass = np.logaddexp.accumulate(
                (np.log(tokens) + sorted_tilts)[:, ::-1], axis=1
            )[:, ::-1]
            log_scale = np.where(
                (remaining_target > 0) & (tokens > 0),
                np.log(remaining_target) - log_tail_mass,
                -np.inf,
            ).max(axis=1, keepdims=True)
        return max_rate * np.exp(np.minimum(log_scale + tilts - log(max_rate), 0))

    def sums(self, multipliers: np.ndarray, max_rate: float) -> np.ndarray:
        """Return the entropy term, sampled tokens per share and flattened Hessian as one vector."""
        rates = self.rates(multipliers, max_rate)
        sampled_tokens = rates * self.tokens
        uncapped = (sampled_tokens * (rates < max_rate))[..., None]
        mean = (uncapped * self.features).sum(axis=1, keepdims=True) / np.maximum(
            uncapped.sum(axis=1, keepdims=True), 1e-300
        )
        centred = self.features - mean
        hessian = np.tensordot(uncapped * centred, centred, ((0, 1), (0, 1)))
        entropy = np.vdot(sampled_tokens, np.log(np.where(rates > 0, rates, 1)))
        return np.concatenate(
            [[entropy], np.tensordot(sampled_tokens, self.features), hessian.ravel()]
        )


def solve_sampling_rates(
    cells: DataFrame, shares: Sequence[float], max_rate: float, strict: bool = True
) -> DataFrame:
    """Add a sampling ``rate`` for each ``cell`` (a source plus one flag per share) from ``tokens`` and ``target``."""
    sorted_cells = F.sort_array(F.collect_list(F.struct(*cells.columns))).alias("cells")
    aggregates = F.max("target").cast("double").alias("target"), F.sum("tokens").alias(
        "tokens"
    )
    sources = materialize(cells.groupBy("cell.source").agg(*aggregates, sorted_cells))
    is_infeasible = F.col("target") > F.col("tokens") * (max_rate * (1 + _TOLERANCE))
    total_target, any_infeasible = sources.agg(
        F.sum("target"), F.bool_or(is_infeasible & (F.col("tokens") > 0))
    ).first()
    if any_infeasible:
        raise ValueError("the target of a source cannot be met at the highest rate")
    multipliers = np.zeros(len(shares))
    if shares and total_target:
        multipliers = _minimise_dual(
            sources, np.array(shares), total_target, max_rate, 0 if strict else _RIDGE
        )

    def append_rates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_batch = _Sources.of(batch, len(shares))
            # Round away floating-point error from summation order so reruns are reproducible.
            rates = source_batch.rates(multipliers.round(8), max_rate)[
                source_batch.places
            ].round(12)
            yield pa.RecordBatch.from_struct_array(
                batch["cells"].flatten()
            ).append_column("rate", pa.array(rates))

    return materialize(
        sources.mapInArrow(
            append_rates, f"{', '.join(map(' '.join, cells.dtypes))}, rate double"
        )
    )


def _minimise_dual(
    sources: DataFrame,
    shares: np.ndarray,
    total_target: float,
    max_rate: float,
    ridge: float,
) -> np.ndarray:
    """Return the Lagrange multipliers that minimise the per-token dual objective."""
    share_count = len(shares)
    identity = np.eye(len(shares))
    candidates = np.zeros((1, share_count))
    while True:
        sums = _evaluate_multipliers(sources, candidates, max_rate) / total_target
        gradients = sums[:, 1 : share_count + 1] - shares + ridge * candidates
        objectives = (candidates * (gradients - ridge / 2 * candidates)).sum(
            axis=1
        ) - sums[:, 0]
        # Near the minimum, objective values differ by less than rounding error, so break ties by gradient norm.
        roundoff = 1e-14 * (1 + np.abs(candidates[0]).sum())
        best = np.where(
            objectives <= objectives.min() + roundoff,
            np.abs(gradients).max(axis=1),
            np.inf,
        ).argmin()
        gradient = gradients[best]
        hessian = sums[best, share_count + 1 :].reshape(share_count, share_count)
        if np.abs(gradient).max() < _TOLERANCE:
            return candidates[best]
        # By weak duality, the dual is at least the negated entropy term of any feasible rates, so >= -log(max_rate).
        if not ridge and objectives[best] < -log(max_rate) - _TOLERANCE:
            raise ValueError(
                "the shares cannot be met together with the sources' targets and the highest rate"
            )
        if len(candidates) > 1 and best == 0:
            raise ArithmeticError(
                "rounding keeps the mix from coming any closer to its shares"
            )
        direction = -np.linalg.solve(
            hessian + (ridge + gradient @ gradient) * identity, gradient
        )
        candidates = candidates[best] + np.outer([0, *_STEP_SIZES], direction)


def _evaluate_multipliers(
    sources: DataFrame, candidates: np.ndarray, max_rate: float
) -> np.ndarray:
    """Aggregate :meth:`_Sources.sums` over all sources, returning one row per candidate multiplier vector."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_batch = _Sources.of(batch, candidates.shape[1])
            sums = np.concatenate(
                [source_batch.sums(multipliers, max_rate) for multipliers in candidates]
            )
            yield pa.record_batch({"place": np.arange(len(sums)), "part": sums})

    partial_sums = sources.mapInArrow(compute_partial_sums, "place long, part double")
    totals = (
        partial_sums.groupBy("place")
        .agg(F.sum("part").alias("total"))
        .toArrow()
        .sort_by("place")
    )
    return totals["total"].to_numpy().reshape(len(candidates), -1)
