"""Rows that no other row beats on all of several scores together."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.sources.store import ensure_checkpoint_dir

#: Rows that one task compares with as many others.
BLOCK_ROWS = 5_000


def _beaten(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which rows some other equals or exceeds in every score, and exceeds in one."""
    out = np.zeros(len(rows), bool)
    for i, row in enumerate(rows):
        at_least = others[(others >= row).all(axis=1)]
        out[i] = (at_least > row).any()
    return out


def undominated(df: DataFrame, ident: str, scores: Sequence[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The rows of `df` that no other row beats: none of its scores lower and one higher.

    NULL scores count 0. Equal rows don't beat each other. Each partition first drops what it can
    beat itself; what is left is compared in blocks, so no task holds more than two of them."""
    scores = list(scores)
    ensure_checkpoint_dir(df.sparkSession)
    points = df.select(F.col(ident).alias("id"), *[F.coalesce(F.col(s).cast("double"), F.lit(0.0)).alias(s) for s in scores])

    def best_of_part(batches):
        best = None
        for batch in batches:
            best = batch if best is None else pd.concat([best, batch])
            # The highest sums first: they beat most others, and nothing after them beats them.
            values = best[scores].to_numpy()
            leaders = values[np.argsort(-values.sum(axis=1))[:100]]
            best = best[~_beaten(values, leaders)]
            if len(best) <= block_rows:
                values = best[scores].to_numpy()
                best = best[~_beaten(values, values)]
            else:
                yield best
                best = None
        if best is not None:
            yield best

    left = points.mapInPandas(best_of_part, points.schema).checkpoint()
    blocks = left.count() // block_rows + 1
    own = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows = left.select("id", *scores, own.alias("block"), every.alias("against"))
    others = left.select(*[F.col(s).alias(f"other_{s}") for s in scores], own.alias("other_own"), every.alias("other_block"))

    def beaten_by_block(rows: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        beaten = _beaten(rows[scores].to_numpy(), others[[f"other_{s}" for s in scores]].to_numpy())
        return rows.loc[beaten, ["id"]]

    beaten = (
        rows.groupBy("block", "against").cogroup(others.groupBy("other_block", "other_own"))
        .applyInPandas(beaten_by_block, left.select("id").schema)
    )
    kept = left.join(beaten, "id", "left_anti").select(F.col("id").alias(ident))
    return df.join(kept, ident, "left_semi")
