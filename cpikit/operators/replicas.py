"""Bootstrap replicas of the monthly index, in Python workers.  Shipped by value.

A replica counts every product k times, with k drawn from the Poisson distribution with
mean 1 by a hash of product and replica.  All replicas of a category are one matrix
product of its products' sums and their draws.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa

#: Products multiplied at a time.
AT_ONCE = 512
_STEPS = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(20)])
SUMS = "category_id string, weight double, piece long, month int, report binary, base binary"
TOTALS = "month int, part binary, whole binary"


def draws(products: np.ndarray, replicas: int) -> np.ndarray:
    """How often each replica holds each product, given 64-bit hashes of the products."""
    mixed = products.view(np.uint64)[:, None] + np.arange(1, replicas + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    share = (mixed ^ (mixed >> np.uint64(31))).astype(np.float64) / 2.0**64
    return np.searchsorted(_STEPS, share, side="right").astype(np.float64)


def sum_batches(months: int, replicas: int):
    """``mapInArrow`` body: each category's replicated sums, counts and rows, per month and over the base window.

    Rows (category_id, weight, piece, product, facts) arrive in order of their category.
    """

    def run(batches):
        category, weight, piece, report, base = None, 0.0, 0, None, None

        def finished():
            present = np.flatnonzero(report[2].any(axis=1))
            rows = {"category_id": [category] * len(present), "weight": [weight] * len(present), "piece": [piece] * len(present), "month": present.astype(np.int32),
                    "report": [report[:, m].tobytes() for m in present], "base": [base.tobytes()] * len(present)}
            return pa.RecordBatch.from_pydict(rows, schema=SCHEMA)

        for batch in batches:
            names = batch.column(0).to_pylist()
            change = [i for i in range(len(names)) if not i or names[i] != names[i - 1]]
            for first, end in zip(change, [*change[1:], len(names)]):
                if names[first] != category:
                    if report is not None:
                        yield finished()
                    category, weight, piece = names[first], batch.column(1)[first].as_py(), batch.column(2)[first].as_py()
                    report, base = np.zeros((3, months, replicas)), np.zeros((3, replicas))
                for low in range(first, end, AT_ONCE):
                    part = batch.slice(low, min(AT_ONCE, end - low))
                    times, facts = draws(part.column(3).to_numpy(), replicas), part.column(4)
                    product = np.repeat(np.arange(len(facts)), np.diff(facts.offsets.to_numpy()))
                    month, *sums = (facts.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(7))
                    for n in range(3):
                        dense, alone = np.zeros((months, len(facts))), np.zeros(len(facts))
                        dense[month, product] = sums[n]
                        np.add.at(alone, product, sums[3 + n])
                        report[n] += dense @ times
                        base[n] += alone @ times
        if report is not None:
            yield finished()

    return run


SCHEMA = pa.schema([("category_id", pa.string()), ("weight", pa.float64()), ("piece", pa.int64()), ("month", pa.int32()), ("report", pa.binary()), ("base", pa.binary())])


def term_batches(months: int, replicas: int):
    """``mapInArrow`` body: weighted relatives and weights per month, summed over the categories of a task.

    Rows are those of :func:`sum_batches`, in order of category and month.  A large category has
    several rows per month, from parts of its products; base sums repeat in each month.
    """

    def run(batches):
        part, whole = np.zeros((months, replicas)), np.zeros((months, replicas))
        category, weight, report, base = None, 0.0, {}, {}

        def finish() -> None:
            total, count, rows = sum(base.values())
            with np.errstate(divide="ignore", invalid="ignore"):
                mean = np.where((count > 0) & (total != 0), total / count, np.nan)
                for month, (s, n, r) in report.items():
                    there = (r > 0) & (rows > 0)
                    relative = np.where(there & (n > 0), 100 * (s / n) / mean, np.nan)
                    part[month] += np.where(np.isnan(relative), 0, weight * relative)
                    whole[month] += there * weight

        for batch in batches:
            for row in batch.to_pylist():
                if row["category_id"] != category:
                    if report:
                        finish()
                    category, weight, report, base = row["category_id"], row["weight"], {}, {}
                report[row["month"]] = report.get(row["month"], 0) + np.frombuffer(row["report"]).reshape(3, replicas)
                base[row["piece"]] = np.frombuffer(row["base"]).reshape(3, replicas)
        if report:
            finish()
        there = np.flatnonzero(whole.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(there.astype(np.int32)), *(pa.array([x[m].tobytes() for m in there], pa.binary()) for x in (part, whole))], ["month", "part", "whole"]
        )

    return run


def bands(rows: pd.DataFrame) -> pd.DataFrame:
    """``applyInPandas`` body: the middle 95 percent of one month's replicas."""
    part, whole = (sum(np.frombuffer(x) for x in rows[c]) for c in ("part", "whole"))
    cpi = part[whole != 0] / whole[whole != 0]
    lower, upper = np.percentile(cpi, [2.5, 97.5]) if len(cpi) else (None, None)
    return pd.DataFrame({"month": [rows["month"].iloc[0]], "lower": [lower], "upper": [upper]})
