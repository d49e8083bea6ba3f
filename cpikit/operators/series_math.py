"""Numeric steps that run in Python workers: month effects and level breaks.  Shipped by value."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa


def effect_sums(months: int):
    """``mapInArrow`` body: the normal equations of the month effects, as (slot, total).

    Rows are items with a list of (month, weight, log_price).  Taking out each item's own
    weighted mean leaves equations of the months alone, whose number is bounded.
    """

    def run(batches):
        matrix, right = np.zeros((months, months)), np.zeros(months)
        for batch in batches:
            lists = batch.column(0)
            item = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            month, weight, log_price = (lists.flatten().field(i).to_numpy() for i in range(3))
            weights, prices = np.zeros((len(lists), months)), np.zeros((len(lists), months))
            weights[item, month], prices[item, month] = weight, log_price
            total = weights.sum(axis=1)
            mean = (weights * prices).sum(axis=1) / total
            matrix += np.diag(weights.sum(axis=0)) - (weights / total[:, None]).T @ weights
            right += (weights * (prices - mean[:, None])).sum(axis=0)
        totals = np.append(matrix.ravel(), right)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], ["slot", "total"])

    return run


def month_effects(matrix: np.ndarray, right: np.ndarray, first: int) -> dict[int, float]:
    """Effects relative to the month ``first``, of the months that a chain of items links to it."""
    linked, waiting = {first}, [first]
    while waiting:
        found = {int(m) for m in np.flatnonzero(matrix[waiting.pop()] < 0)} - linked
        linked |= found
        waiting += found
    others = sorted(linked - {first})
    solved = np.linalg.solve(matrix[np.ix_(others, others)], right[others]) if others else []
    return {first: 0.0} | dict(zip(others, map(float, solved)))


def best_segments(values: np.ndarray, penalty: float, prune: bool = True) -> list[int]:
    """Starts of the segments with the least squared distance from their means plus penalties.

    On equal sums the fewest segments win, then the earliest breaks.  A start is
    given up once a later one is better whatever follows.
    """
    values = values - values.mean()
    sums, squares = np.append(0, np.cumsum(values)), np.append(0, np.cumsum(values**2))
    slack = 1e-12 * max(squares[-1], 1e-300)
    best, count, last = np.zeros(len(values) + 1), np.zeros(len(values) + 1, dtype=int), np.zeros(len(values) + 1, dtype=int)
    best[0] = -penalty

    def breaks(end: int) -> list[int]:
        found = []
        while end:
            end = int(last[end])
            found.append(end)
        return found[::-1]

    starts = np.array([0])
    for end in range(1, len(values) + 1):
        inner = np.maximum(squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts), 0)
        total = best[starts] + inner + penalty
        equal = starts[total <= total.min() + slack]
        fewest = equal[count[equal] == count[equal].min()]
        last[end] = fewest[0] if len(fewest) == 1 else min(fewest, key=lambda s: [*breaks(s), s])
        best[end], count[end] = total.min(), count[last[end]] + 1
        if prune:
            starts = starts[best[starts] + inner <= best[end] + slack]
        starts = np.append(starts, end)
    return breaks(len(values))


def segment_batches(factor: float):
    """``applyInPandas`` body: the segments of one category's daily means."""

    def run(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date", ignore_index=True)
        logs = np.log(days["price"].to_numpy())
        penalty = factor * np.log(len(logs)) * np.mean(np.diff(logs) ** 2) / 2 if len(logs) > 1 else 0.0
        starts = best_segments(logs, penalty)
        ends = [*starts[1:], len(logs)]
        return pd.DataFrame({
            "category_id": days["category_id"][0], "first_date": days["date"][starts].to_numpy(),
            "last_date": days["date"][[e - 1 for e in ends]].to_numpy(), "days": np.subtract(ends, starts),
            "level": [np.exp(logs[a:b].mean()) for a, b in zip(starts, ends)],
        })

    return run
