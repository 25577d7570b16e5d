"""Shards of near equal size whose documents are alike in their metadata."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arealens.llm.common import number_within, stored

#: A position along a dimension has 63 bits: 20 of its value, 31 of the text, 12 of the id.
VALUE_BITS, TEXT_BITS, ID_BITS = 20, 31, 12
KEY_BITS = VALUE_BITS + TEXT_BITS + ID_BITS
STEP_BITS = 10
#: Copies of a text are dealt over so many join keys.
SALTS = 16


@dataclass
class Node:
    """A box of the tree: one shard, or a cut at `at` along `axis` into two boxes."""

    shards: int
    first: int
    axis: str = ""
    at: int = 0
    low: "Node | None" = None
    high: "Node | None" = None

    def leaves(self) -> list["Node"]:
        return [self] if self.low is None else self.low.leaves() + self.high.leaves()

    def column(self) -> Column:
        """First shard of the box that holds a row."""
        if self.low is None:
            return F.lit(self.first)
        return F.when(F.col(self.axis) <= self.at, self.low.column()).otherwise(self.high.column())


def _like_first_copy(rows: DataFrame, metadata: list[str]) -> DataFrame:
    """Give all copies of a text the metadata of the one with the least id."""
    if not metadata:
        return rows
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *metadata)).alias("first")
    repeated = rows.groupBy("text_hash").agg(first, F.count("*").alias("n")).where("n > 1").drop("n")
    dealt = repeated.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    joined = rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))).join(dealt, ["text_hash", "salt"], "left")
    return joined.withColumns({c: F.when(F.col("first").isNull(), F.col(c)).otherwise(F.col(f"first.{c}")) for c in metadata})


def _positions(docs: DataFrame, size: Column) -> dict[str, Column]:
    """Position of a row along each metadata dimension, as a 63-bit number.

    Ties are ordered by text, then by id: copies of a text lie side by side, and even one
    text held by most documents can be cut anywhere.
    """
    top = F.lit(2**VALUE_BITS - 1)
    spread = lambda c: F.shiftright(F.crc32(F.coalesce(c.cast("string"), F.lit("")).cast("binary")), 32 - VALUE_BITS)
    values = {"by_size": F.least(top, F.floor(F.log2(size.cast("double")) * 2**14)).cast("long")}
    values |= {f"by_{c}": spread(docs[c]) for c in ("lang", "source") if c in docs.columns}
    text = F.shiftrightunsigned("text_hash", 64 - TEXT_BITS)
    row = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - ID_BITS)
    return {
        name: F.shiftleft(v, TEXT_BITS + ID_BITS) + F.shiftleft(text, ID_BITS) + row for name, v in values.items()
    }


def _cut(rows: DataFrame, axes: list[str], nodes: list[Node], tolerance: float, divisible: float) -> None:
    """Cut each node of `nodes` at the weighted median along its widest dimension.

    Copies of one text aren't cut apart unless they weigh more than `divisible` of a shard.

    The medians of all nodes are found together: each pass sums the sizes in up to 1,024
    bins a node and goes on inside the bin that holds the median.
    """
    box = F.col("box")
    widths = rows.groupBy("box").agg(
        F.sum("size").alias("total"), *[(F.max(a) / 2.0 - F.min(a) / 2.0).alias(a) for a in axes]
    )
    found = {r["box"]: r for r in widths.collect()}
    open_nodes = {}
    for n in nodes:
        r = found.get(n.first)
        n.axis = max(axes, key=lambda a: r[a]) if r else axes[0]
        total = r["total"] if r else 0
        open_nodes[n.first] = {"node": n, "prefix": 0, "below": 0, "goal": total * (n.shards // 2) / n.shards, "shard": total / n.shards}
    left = KEY_BITS
    while open_nodes and left > 0:
        width = min(STEP_BITS, left - ID_BITS if left > ID_BITS else left)
        left -= width
        inside, key = F.lit(False), F.lit(None).cast("long")
        for first, s in open_nodes.items():
            axis = F.col(s["node"].axis)
            inside = inside | ((box == first) & (F.shiftright(axis, left + width) == s["prefix"]))
            key = F.when(box == first, axis).otherwise(key)
        bins = rows.where(inside).groupBy("box", F.shiftright(key, left).alias("bin")).agg(F.sum("size").alias("size"))
        by_box: dict[int, list] = {}
        for r in bins.collect():
            by_box.setdefault(r["box"], []).append((r["bin"], r["size"]))
        for first, s in list(open_nodes.items()):
            for number, weight in sorted(by_box.get(first, [])):
                s["prefix"] = number
                if s["below"] + weight >= s["goal"]:
                    break
                s["below"] += weight
            else:
                weight = 0
            before, after = s["goal"] - s["below"], s["below"] + weight - s["goal"]
            one_text = left == ID_BITS and weight <= divisible * s["shard"]
            if min(abs(before), abs(after)) <= tolerance * s["shard"] or one_text or left == 0:
                take = abs(after) <= abs(before)
                s["node"].at = ((s["prefix"] + take) << left) - 1
                del open_nodes[first]


def shard_by_metadata(docs: DataFrame, shards: int = 24, tolerance: float = 0.002, divisible: float = 0.05) -> DataFrame:
    """Put documents into `shards` shards of near equal bytes by a k-d tree.

    Each box of the tree is cut at the weighted median along the metadata dimension (size,
    language, source) that is widest in it, until a box is one shard. `tolerance` is how far
    a cut may miss the median, as a share of a shard. Copies of one text share a shard, unless
    they weigh more than `divisible` of one: there a cut may fall between them. Returns per input row `doc_id`, `size`
    (UTF-8 bytes of the text and 8 more), `text_crc32`, `shard` and `slot` (its place in the
    shard, without gaps). Nulls in any column count as empty values; repeated rows are placed
    each on their own. Only metadata is shuffled, never texts.
    """
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long")
    metadata = [c for c in ("lang", "source") if c in docs.columns]
    read = stored(
        docs.select(
            "doc_id",
            size.alias("size"),
            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
            F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
            *metadata,
        )
    )
    alike = _like_first_copy(read, metadata)
    positions = _positions(alike, F.col("size"))
    rows = stored(alike.select("doc_id", "size", "text_crc32", *[p.alias(a) for a, p in positions.items()]))
    root = Node(shards, 0)
    while todo := [n for n in root.leaves() if n.shards > 1]:
        _cut(rows.withColumn("box", root.column()), list(positions), todo, tolerance, divisible)
        for n in todo:
            half = n.shards // 2
            n.low, n.high = Node(half, n.first), Node(n.shards - half, n.first + half)
    placed = rows.withColumn("shard", root.column())
    return number_within(placed, "shard", ["doc_id", "size", "text_crc32"], "slot").select("doc_id", "size", "text_crc32", "shard", "slot")
