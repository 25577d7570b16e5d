"""Similar names found without comparing all pairs."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arealens.functions.text import WHITESPACE, strip_ws


def comparable_name(name: Column | str) -> Column:
    """A name up to its first bracket, with single spaces and without any at the ends."""
    plain = F.substring_index(F.col(name) if isinstance(name, str) else name, "(", 1)
    return strip_ws(F.regexp_replace(plain, f"[{re.escape(WHITESPACE)}]+", " "))


def _letter_pairs(name: Column) -> Column:
    """Pairs of neighbouring letters, the ends marked, each with its number among equal ones."""
    marked = F.concat(F.lit("^"), name, F.lit("$"))
    pairs = F.transform(F.sequence(F.lit(1), F.char_length(marked) - 1), lambda i: F.substring(marked, i, 2))
    return F.transform(pairs, lambda p, i: F.struct(p.alias("pair"), F.size(F.filter(F.slice(pairs, 1, i + 1), lambda q: q == p)).alias("nth")))


def similar_names(left: DataFrame, right: DataFrame, letters_per_edit: int = 5) -> DataFrame:
    """Pairs of names (`left_name`, `right_name`) and their `edit_distance`, where that is at most
    one for every `letters_per_edit` letters of the longer name.

    Both inputs have a column `name`; repeats, nulls and empty names are ignored. An edit changes
    two letter pairs at most, so names within d edits share one of their 2d + 1 rarest pairs.
    Only names that share one are compared."""

    def rarest(names: DataFrame, side: str) -> DataFrame:
        pairs = names.select("name", F.explode(_letter_pairs(F.col("name"))).alias("pair"))
        order = Window.partitionBy("name").orderBy(F.coalesce("n_names", F.lit(0)), "pair")
        # The longer name may have a quarter more letters than this one.
        needed = 2 * F.floor(F.char_length("name") / (letters_per_edit - 1)) + 1
        placed = pairs.join(frequency, "pair", "left").withColumn("place", F.row_number().over(order))
        return placed.where(F.col("place") <= needed).select("pair", F.col("name").alias(side))

    left, right = (df.select("name").where("name != ''").distinct() for df in (left, right))
    frequency = right.select(F.explode(_letter_pairs(F.col("name"))).alias("pair")).groupBy("pair").agg(F.count("*").alias("n_names"))
    longer = F.greatest(F.char_length("left_name"), F.char_length("right_name"))
    may_match = letters_per_edit * F.abs(F.char_length("left_name") - F.char_length("right_name")) <= longer
    candidates = rarest(left, "left_name").join(rarest(right, "right_name"), "pair").where(may_match).select("left_name", "right_name").distinct()
    distance = F.levenshtein("left_name", "right_name").cast("long")
    return candidates.withColumn("edit_distance", distance).where(letters_per_edit * F.col("edit_distance") <= longer)
