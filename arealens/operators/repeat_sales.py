"""Price levels over time from homes that sold more than once."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quarterly_index(pairs: DataFrame, base: dt.date) -> DataFrame:
    """`quarter`, `price_index` and `n_pairs` from `earlier_date`, `sale_date`, `earlier_price` and `price`.

    The index is 100 in the quarter that starts at `base`. The logarithms of all levels together
    fit the price changes of all pairs with the least squared error. Quarters that no chain of
    pairs links to the base have no level and no row; `n_pairs` leaves out pairs within a quarter.

    The squared error depends only on the number and the summed change of the pairs between any two
    quarters, so the pairs are first reduced to that. One task then solves for the levels, in a
    matrix with a row per quarter: 400 for a century of sales."""

    def levels(links: pd.DataFrame) -> pd.DataFrame:
        quarters, ends = np.unique(np.concatenate([links["earlier"], links["later"]]), return_inverse=True)
        earlier, later = ends.reshape(2, -1)
        pairs_between, change = links["n"].to_numpy(float), links["change"].to_numpy(float)
        is_base = quarters == base
        linked, n_linked = is_base.copy(), 0
        while linked.sum() > n_linked:
            n_linked = linked.sum()
            reached = linked[earlier] | linked[later]
            linked[earlier[reached]] = linked[later[reached]] = True
        normal, right = np.zeros((len(quarters), len(quarters))), np.zeros(len(quarters))
        for one, other, sign in ((earlier, later, -1), (later, earlier, 1)):
            np.add.at(normal, (one, one), pairs_between)
            np.add.at(normal, (one, other), -pairs_between)
            np.add.at(right, one, sign * change)
        free, level = linked & ~is_base, np.zeros(len(quarters))
        level[free] = np.linalg.solve(normal[np.ix_(free, free)], right[free])
        found = {"quarter": quarters, "price_index": 100 * np.exp(level), "n_pairs": normal.diagonal().astype("int64")}
        return pd.DataFrame(found)[linked]

    links = (
        pairs.groupBy(F.trunc("earlier_date", "quarter").alias("earlier"), F.trunc("sale_date", "quarter").alias("later"))
        .agg(F.count("*").alias("n"), F.sum(F.log(F.col("price") / F.col("earlier_price"))).alias("change"))
        .where("earlier != later")
    )
    # The base has a row even where no pair touches it.
    start = pairs.sparkSession.range(1).select(F.lit(base), F.lit(base), F.lit(0).cast("long"), F.lit(0.0))
    return links.union(start).groupBy().applyInPandas(levels, "quarter date, price_index double, n_pairs long")
