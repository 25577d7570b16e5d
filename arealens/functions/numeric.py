"""Row-wise arithmetic used by the staging and scoring steps."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from arealens.functions.text import col_of


def row_sum(cols: Sequence[Column | str]) -> Column:
    """Sum across columns with NULL counting 0, so an all-NULL row sums to 0."""
    total = F.lit(0).cast("long")
    for c in cols:
        total = total + F.coalesce(col_of(c).cast("long"), F.lit(0).cast("long"))
    return total


def row_mean(cols: Sequence[Column | str]) -> Column:
    """Mean of the non-NULL columns; NULL when all are NULL."""
    cols = [col_of(c) for c in cols]
    total = F.lit(0.0)
    present = F.lit(0)
    for c in cols:
        total = total + F.coalesce(c.cast("double"), F.lit(0.0))
        present = present + F.when(c.isNotNull(), 1).otherwise(0)
    return F.when(present > 0, total / present)


def suppressed_rate(
    count: Column | str, population: Column | str, per: float = 1000.0, min_population: float = 500
) -> Column:
    """count / population * per, NULL when the population is unknown or below the floor."""
    count, population = col_of(count), col_of(population)
    return F.when(
        population.isNotNull() & (population >= F.lit(min_population)) & count.isNotNull(),
        count.cast("double") / population.cast("double") * F.lit(float(per)),
    )


def guarded_cagr(
    p_now: Column | str,
    p_base: Column | str,
    n_now: Column | str,
    n_base: Column | str,
    years: float = 5.0,
    min_sales: int = 3,
) -> Column:
    """(p_now / p_base) ** (1/years) - 1, NULL unless both medians are positive and both
    windows have at least `min_sales` sales."""
    p_now, p_base, n_now, n_base = map(col_of, (p_now, p_base, n_now, n_base))
    ok = (
        p_now.isNotNull()
        & p_base.isNotNull()
        & (p_now > 0)
        & (p_base > 0)
        & (n_now >= min_sales)
        & (n_base >= min_sales)
    )
    return F.when(ok, F.pow(p_now.cast("double") / p_base.cast("double"), F.lit(1.0 / years)) - 1.0)


def years_before(as_of: dt.date, years: int) -> Column:
    """as_of minus whole calendar years as a zone-less midnight timestamp; 29 February
    falls back to 28 February."""
    return F.add_months(F.lit(as_of), -12 * years).cast("timestamp_ntz")
