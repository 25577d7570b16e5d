"""Scoring the fact under many weight settings at once.

A weight setting is a row (scenario_id, w_aff, w_com, w_lif, w_gro, under_budget,
budget, min_pop). Settings are split into blocks by key, and every block is
co-grouped with one copy of the suburb-grain fact, so each task scores its own
settings against the whole fact with vectorised numpy. Nothing passes through the
driver and no row is joined to every other row: the fact is replicated once per
block, and the block count grows with the number of settings.

The fact is bounded by the number of suburbs and its size is checked first. A fact
beyond the bound takes the second way: settings and fact rows are each split into
blocks and meet by an equi-join on the pair of block numbers, with composites as
column expressions and ranks as windows per setting.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arealens.config import PILLARS, ShortlistParams
from arealens.operators.scoring import MIN_WEIGHT_SUM, competition_rank, composite_score, passes_filters

FACT_INPUT_COLUMNS = ("suburb_id", "suburb_name", *PILLARS, "median_sale_price_12m", "total_pop")

# Largest fact scored inside one task; a country has about 15,000 suburbs.
MAX_IN_TASK_FACT_ROWS = 200_000
# Cells of the settings-by-suburbs composite matrix held at once inside a task.
CHUNK_CELLS = 2_000_000
# Output rows one task produces when every pair is emitted.
PAIRS_PER_TASK = 5_000_000

PAIRS_SCHEMA = "scenario_id long, suburb_id string, composite double, rank long, passes boolean"
TOPK_SCHEMA = "scenario_id long, position long, suburb_id string, suburb_name string, composite double, rank long"


# ------------------------------------------------------------------ in-task kernels


def _fact_arrays(fact: pd.DataFrame) -> dict:
    """Fact columns as arrays, ordered by suburb_id so ties resolve by id ascending."""
    f = fact.sort_values("suburb_id", kind="mergesort").reset_index(drop=True)
    pillars = f[list(PILLARS)].astype("float64").fillna(0.0).to_numpy()
    return {
        "ids": f["suburb_id"].to_numpy(dtype=object),
        "names": f["suburb_name"].to_numpy(dtype=object),
        "pillars": pillars,
        "price": f["median_sale_price_12m"].astype("float64").to_numpy(),
        "pop": f["total_pop"].astype("float64").to_numpy(),
    }


def _composites(w: np.ndarray, pillars: np.ndarray) -> np.ndarray:
    """(settings x suburbs) composites, summed in pillar order as the column form is."""
    num = w[:, 0:1] * pillars[None, :, 0]
    for j in range(1, 4):
        num = num + w[:, j : j + 1] * pillars[None, :, j]
    denom = np.maximum(((w[:, 0] + w[:, 1]) + w[:, 2]) + w[:, 3], MIN_WEIGHT_SUM)
    return num / denom[:, None]


def _ranks(c: np.ndarray) -> np.ndarray:
    """1 + number of entries in the same row with a strictly greater value, for every
    entry at once: sort each row descending, give each run of equal values the position
    where it starts, and scatter those positions back."""
    order = np.argsort(-c, axis=1, kind="stable")
    srt = np.take_along_axis(c, order, axis=1)
    idx = np.broadcast_to(np.arange(c.shape[1]), c.shape)
    starts = np.ones(c.shape, dtype=bool)
    starts[:, 1:] = srt[:, 1:] != srt[:, :-1]
    first = np.maximum.accumulate(np.where(starts, idx, 0), axis=1)
    out = np.empty(c.shape, dtype=np.int64)
    np.put_along_axis(out, order, first + 1, axis=1)
    return out


def _passes(settings: pd.DataFrame, fa: dict) -> np.ndarray:
    ub = settings["under_budget"].astype(bool).to_numpy()[:, None]
    budget = settings["budget"].astype("float64").to_numpy()[:, None]
    min_pop = settings["min_pop"].astype("float64").to_numpy()[:, None]
    with np.errstate(invalid="ignore"):
        price_ok = ~ub | (fa["price"][None, :] <= budget)
        pop_ok = fa["pop"][None, :] >= min_pop
    return price_ok & pop_ok


def _weights(settings: pd.DataFrame) -> np.ndarray:
    return settings[["w_aff", "w_com", "w_lif", "w_gro"]].astype("float64").to_numpy()


def _top_positions(c: np.ndarray, ok: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the column indices of the k best passing entries (composite descending,
    then index ascending) and how many there are (fewer than k if fewer pass)."""
    masked = np.where(ok, c, -np.inf)
    n_ok = ok.sum(axis=1)
    kk = min(k, c.shape[1])
    if kk == 0:
        return np.zeros((c.shape[0], 0), dtype=np.int64), n_ok
    # The kk-th largest value per row; everything above it is in, ties at it by index.
    kth = -np.partition(-masked, kk - 1, axis=1)[:, kk - 1 : kk]
    above = masked > kth
    at = masked == kth
    need = kk - above.sum(axis=1, keepdims=True)
    take = above | (at & (np.cumsum(at, axis=1) <= need))
    idx = np.nonzero(take)
    cols = idx[1].reshape(c.shape[0], kk)  # row-major, so indices ascend within each row
    vals = np.take_along_axis(masked, cols, axis=1)
    order = np.argsort(-vals, axis=1, kind="stable")
    return np.take_along_axis(cols, order, axis=1), np.minimum(n_ok, kk)


def _chunks(n_rows: int, n_suburbs: int):
    step = max(1, CHUNK_CELLS // max(1, n_suburbs))
    for lo in range(0, n_rows, step):
        yield lo, min(n_rows, lo + step)


def _pairs_kernel(settings: pd.DataFrame, fact: pd.DataFrame) -> pd.DataFrame:
    if settings.empty or fact.empty:
        return pd.DataFrame(columns=["scenario_id", "suburb_id", "composite", "rank", "passes"])
    fa = _fact_arrays(fact)
    n_f = len(fa["ids"])
    parts = []
    for lo, hi in _chunks(len(settings), n_f):
        s = settings.iloc[lo:hi]
        c = _composites(_weights(s), fa["pillars"])
        parts.append(
            pd.DataFrame(
                {
                    "scenario_id": np.repeat(s["scenario_id"].astype("int64").to_numpy(), n_f),
                    "suburb_id": np.tile(fa["ids"], len(s)),
                    "composite": c.ravel(),
                    "rank": _ranks(c).ravel(),
                    "passes": _passes(s, fa).ravel(),
                }
            )
        )
    return pd.concat(parts, ignore_index=True)


def _topk_kernel(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(settings: pd.DataFrame, fact: pd.DataFrame) -> pd.DataFrame:
        cols = ["scenario_id", "position", "suburb_id", "suburb_name", "composite", "rank"]
        if settings.empty or fact.empty:
            return pd.DataFrame(columns=cols)
        fa = _fact_arrays(fact)
        parts = []
        for lo, hi in _chunks(len(settings), len(fa["ids"])):
            s = settings.iloc[lo:hi]
            c = _composites(_weights(s), fa["pillars"])
            top, n_top = _top_positions(c, _passes(s, fa), k)
            comp = np.take_along_axis(c, top, axis=1)
            # Whole-fact rank of each chosen suburb: 1 + entries of its row above it.
            rank = (c[:, None, :] > comp[:, :, None]).sum(axis=2) + 1
            pos = np.broadcast_to(np.arange(1, top.shape[1] + 1), top.shape)
            keep = pos <= n_top[:, None]
            sid = np.broadcast_to(s["scenario_id"].astype("int64").to_numpy()[:, None], top.shape)
            parts.append(
                pd.DataFrame(
                    {
                        "scenario_id": sid[keep],
                        "position": pos[keep].astype(np.int64),
                        "suburb_id": fa["ids"][top[keep]],
                        "suburb_name": fa["names"][top[keep]],
                        "composite": comp[keep],
                        "rank": rank[keep].astype(np.int64),
                    }
                )
            )
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=cols)

    return run


def _frequency_kernel(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Per block: for every suburb, in how many settings it makes the top k and its best
    position. Pre-aggregated in the task, so at most one row per suburb leaves it."""

    def run(settings: pd.DataFrame, fact: pd.DataFrame) -> pd.DataFrame:
        cols = ["suburb_id", "n_settings", "best_position"]
        if settings.empty or fact.empty:
            return pd.DataFrame(columns=cols)
        fa = _fact_arrays(fact)
        n_f = len(fa["ids"])
        counts = np.zeros(n_f, dtype=np.int64)
        best = np.full(n_f, np.iinfo(np.int64).max, dtype=np.int64)
        for lo, hi in _chunks(len(settings), n_f):
            s = settings.iloc[lo:hi]
            c = _composites(_weights(s), fa["pillars"])
            top, n_top = _top_positions(c, _passes(s, fa), k)
            pos = np.broadcast_to(np.arange(1, top.shape[1] + 1), top.shape)
            valid = pos <= n_top[:, None]
            cols_hit = top[valid]
            counts += np.bincount(cols_hit, minlength=n_f)
            np.minimum.at(best, cols_hit, pos[valid])
        hit = counts > 0
        return pd.DataFrame(
            {"suburb_id": fa["ids"][hit], "n_settings": counts[hit], "best_position": best[hit]}
        )

    return run


# ------------------------------------------------------------------ Spark plans


def _fact_input(fact: DataFrame) -> DataFrame:
    return fact.select(*FACT_INPUT_COLUMNS)


def _settings_input(settings: DataFrame) -> DataFrame:
    return settings.select(
        F.col("scenario_id").cast("long"),
        *[F.col(c).cast("double") for c in ("w_aff", "w_com", "w_lif", "w_gro")],
        F.col("under_budget").cast("boolean"),
        F.col("budget").cast("double"),
        F.col("min_pop").cast("double"),
    )


def _n_blocks(spark: SparkSession, n_settings: int, per_block: int) -> int:
    return max(1, min(max(1, n_settings), max(math.ceil(n_settings / per_block), spark.sparkContext.defaultParallelism)))


def _cogroup(
    settings: DataFrame,
    fact: DataFrame,
    n_blocks: int,
    kernel: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    s = settings.withColumn("_blk", F.pmod(F.xxhash64("scenario_id"), F.lit(n_blocks)))
    f = fact.withColumn("_blk", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))

    def per_block(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return kernel(left.drop(columns="_blk"), right.drop(columns="_blk"))

    # A given number of partitions keeps adaptive execution from merging the small blocks into one task.
    left, right = s.repartition(n_blocks, "_blk"), f.repartition(n_blocks, "_blk")
    return left.groupBy("_blk").cogroup(right.groupBy("_blk")).applyInPandas(per_block, schema)


def _fits_in_task(fact: DataFrame) -> tuple[bool, int]:
    n = fact.count()
    return n <= MAX_IN_TASK_FACT_ROWS, n


def _pairs_by_join(settings: DataFrame, fact: DataFrame, n_settings: int, n_fact: int) -> DataFrame:
    """All (setting, suburb) pairs through an equi-join on (setting block, fact block)."""
    fb = max(1, math.ceil(n_fact / 50_000))
    sb = max(1, math.ceil(n_settings / 1_000))
    s = settings.withColumn("_sb", F.pmod(F.xxhash64("scenario_id"), F.lit(sb))).withColumn(
        "_fb", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(fb - 1).cast("long")))
    )
    f = fact.withColumn("_fb", F.pmod(F.xxhash64("suburb_id"), F.lit(fb))).withColumn(
        "_sb", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(sb - 1).cast("long")))
    )
    pairs = s.join(f, ["_sb", "_fb"]).drop("_sb", "_fb")
    weights = tuple(F.col(c) for c in ("w_aff", "w_com", "w_lif", "w_gro"))
    return pairs.withColumn("composite", composite_score(weights)).withColumn(
        "passes", passes_filters(F.col("under_budget"), F.col("budget"), F.col("min_pop"))
    )


def scenario_pairs(spark: SparkSession, fact: DataFrame, settings: DataFrame) -> DataFrame:
    """Every (setting, suburb) pair: composite, whole-fact rank under the setting, and
    whether the suburb passes the setting's filters."""
    f = _fact_input(fact)
    s = _settings_input(settings)
    fits, n_fact = _fits_in_task(f)
    n_settings = s.count()
    if fits:
        per_block = max(1, PAIRS_PER_TASK // max(1, n_fact))
        return _cogroup(s, f, _n_blocks(spark, n_settings, per_block), _pairs_kernel, PAIRS_SCHEMA)
    pairs = _pairs_by_join(s, f, n_settings, n_fact)
    return pairs.withColumn("rank", competition_rank("composite", "scenario_id")).select(
        "scenario_id", "suburb_id", "composite", "rank", "passes"
    )


def scenario_top(spark: SparkSession, fact: DataFrame, settings: DataFrame, k: int = 5) -> DataFrame:
    """For every setting, its k best passing suburbs (composite descending, id ascending)
    with position 1..k and whole-fact rank."""
    f = _fact_input(fact)
    s = _settings_input(settings)
    fits, n_fact = _fits_in_task(f)
    n_settings = s.count()
    if fits:
        return _cogroup(s, f, _n_blocks(spark, n_settings, 20_000), _topk_kernel(k), TOPK_SCHEMA)
    pairs = _pairs_by_join(s, f, n_settings, n_fact).withColumn(
        "rank", competition_rank("composite", "scenario_id")
    )
    w = Window.partitionBy("scenario_id").orderBy(F.col("composite").desc(), F.col("suburb_id").asc())
    return (
        pairs.where("passes")
        .withColumn("position", F.row_number().over(w).cast("long"))
        .where(F.col("position") <= k)
        .select("scenario_id", "position", "suburb_id", "suburb_name", "composite", "rank")
    )


def weight_grid(spark: SparkSession, steps: int = 20) -> DataFrame:
    """Every weight setting on the grid i/steps for i = 0..steps, all-zero included,
    generated by Spark as a range and decoded with column arithmetic."""
    n = steps + 1
    ids = spark.range(n**4)

    def digit(p: int):
        return (F.floor(F.col("id") / F.lit(n**p)) % F.lit(n)).cast("double") / F.lit(float(steps))

    return ids.select(
        F.col("id").alias("scenario_id"),
        digit(3).alias("w_aff"),
        digit(2).alias("w_com"),
        digit(1).alias("w_lif"),
        digit(0).alias("w_gro"),
    )


def top_k_frequency(
    spark: SparkSession,
    fact: DataFrame,
    settings: DataFrame,
    k: int = 20,
    filters: ShortlistParams = ShortlistParams(),
) -> DataFrame:
    """Across settings sharing one set of filters: how often each suburb makes the top k
    of the passing suburbs, and its best position."""
    passing = fact.where(passes_filters(filters.under_budget, filters.budget, filters.min_pop))
    s = settings.select(
        "scenario_id",
        "w_aff",
        "w_com",
        "w_lif",
        "w_gro",
        F.lit(False).alias("under_budget"),
        F.lit(0.0).alias("budget"),
        F.lit(float("-inf")).alias("min_pop"),
    )
    f = _fact_input(passing).withColumn("total_pop", F.coalesce(F.col("total_pop").cast("double"), F.lit(0.0)))
    fits, n_fact = _fits_in_task(f)
    n_settings = s.count()
    if fits:
        partial = _cogroup(
            _settings_input(s),
            f,
            _n_blocks(spark, n_settings, 20_000),
            _frequency_kernel(k),
            "suburb_id string, n_settings long, best_position long",
        )
    else:
        top = scenario_top(spark, f, s, k)
        partial = top.select("suburb_id", F.lit(1).cast("long").alias("n_settings"), F.col("position").alias("best_position"))
    totals = partial.groupBy("suburb_id").agg(
        F.sum("n_settings").cast("long").alias("n_settings"),
        F.min("best_position").cast("long").alias("best_position"),
    )
    return totals.join(passing.select("suburb_id", "suburb_name"), "suburb_id").select(
        "suburb_id", "suburb_name", "n_settings", "best_position"
    )
