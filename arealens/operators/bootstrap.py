"""How far medians would move if the same number of values were drawn again."""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def middle_ranks(n: int, replicates: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Places, in the order of `n` values, of the two middle ones of `n` draws with replacement.

    The k-th least of n uniform draws has a beta distribution, so no draw is made one by one."""
    k = (n + 1) // 2
    low = rng.beta(k, n - k + 1, replicates)
    high = low if n % 2 else low + (1 - low) * rng.beta(1, n - k, replicates)
    return tuple(np.minimum((u * n).astype(np.int64), n - 1) for u in (low, high))


def resampled_medians(
    df: DataFrame, keys: Sequence[str], value: str, replicates: int, median_name: str = "median", count_name: str = "n", seed: int = 1
) -> DataFrame:
    """Medians of each group when its values are drawn anew, with replacement and equally many.

    One row per group and `replicate`, from 1. Rows are first counted per value, so a task gets the
    distinct values of a group. Draws depend on the group's keys and the seed only. NULL values
    are left out."""
    keys = list(keys)
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_count"))
    more = [T.StructField("replicate", T.IntegerType()), T.StructField(median_name, T.DoubleType()), T.StructField(count_name, T.LongType())]
    schema = T.StructType([*df.select(*keys).schema.fields, *more])

    def draw(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(value)
        ends = group["_count"].cumsum().to_numpy()
        rng = np.random.default_rng([seed, *(crc32(str(k).encode()) for k in key)])
        places = middle_ranks(int(ends[-1]), replicates, rng)
        low, high = (group[value].to_numpy(float)[np.searchsorted(ends, p, side="right")] for p in places)
        out = pd.DataFrame({"replicate": np.arange(1, replicates + 1, dtype=np.int32), median_name: (low + high) / 2, count_name: ends[-1]})
        return out.assign(**dict(zip(keys, key)))[schema.names]

    return counted.groupBy(*keys).applyInPandas(draw, schema)
