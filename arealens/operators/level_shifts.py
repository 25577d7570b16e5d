"""Lasting changes in the level of count series."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

STRETCHES = "array<struct<first:int, last:int, total:long>>"


def _log_likelihood(total: np.ndarray, length: np.ndarray) -> np.ndarray:
    return total * np.log(np.where(total > 0, total, 1) / length)


def split_series(counts: np.ndarray, shortest: int, least_gain: float) -> list[tuple[int, int, int]]:
    """First and last index and sum of each stretch of steady level."""
    sums = np.concatenate([[0], np.cumsum(counts)])
    out, todo = [], [(0, len(counts))]
    while todo:
        start, stop = todo.pop()
        cuts = np.arange(start + shortest, stop - shortest + 1)
        if len(cuts):
            before, after = sums[cuts] - sums[start], sums[stop] - sums[cuts]
            apart = _log_likelihood(before, cuts - start) + _log_likelihood(after, stop - cuts)
            gains = apart - _log_likelihood(sums[stop] - sums[start], stop - start)
            if gains.max() > least_gain:
                cut = cuts[np.argmax(gains >= gains.max() * (1 - 1e-9))]
                todo += [(cut, stop), (start, cut)]
                continue
        if stop > start:
            out.append((start, stop - 1, int(sums[stop] - sums[start])))
    return out


def steady_stretches(counts: Column | str, shortest: int = 12, least_gain: float = 12.0) -> Column:
    """Cut a series of counts where its level shifts for good: `first`, `last` and `total` per stretch.

    A stretch is cut where two Poisson rates explain it best, if that raises the logarithm of the
    likelihood by more than `least_gain`, and both parts likewise; none is shorter than `shortest`."""

    def split(series: pa.Array) -> pa.Array:
        found = [[dict(zip(("first", "last", "total"), s)) for s in split_series(np.array(c, np.int64), shortest, least_gain)] for c in series.to_pylist()]
        return pa.array(found, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("total", pa.int64())])))

    return F.arrow_udf(split, STRETCHES)(counts)
