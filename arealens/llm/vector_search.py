"""Exact nearest vectors by inner product, from an M-tree whose branches lie in separate tasks.

The tree has three levels. The root's entries are branches, a branch's entries are pages, and a
page's are vectors. Each entry knows its distance to the node above it, and each node the radius
that covers its entries, so the triangle inequality rules out most distances unseen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arealens.llm.common import stored

PAGE_ROWS = 256
BRANCH_ROWS = 4_096
#: A branch of more vectors is split, whatever their distances.
MOST_BRANCH_ROWS = 500_000
MOST_BRANCHES = 2_048
#: Inner products of vectors below this length fit into a long.
LONGEST = 2.0**31


def whole_vectors(vectors: DataFrame, queries: Column, ident: str, values: str, scale: int) -> DataFrame:
    """`id`, `vector` and `asked`: components times `scale`, rounded down and padded with zeros to one width."""
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(values, lambda x: x.cast("double") * scale)
    rows = vectors.select(
        F.col(ident).cast("long").alias("id"),
        F.when(usable, scaled).alias("scaled"),
        F.coalesce(queries, F.lit(False)).alias("asked"),
    )
    length = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x))
    whole = stored(
        rows.where(F.col("id").isNotNull() & (length < LONGEST)).select("id", F.transform("scaled", lambda x: F.floor(x)).alias("vector"), "asked")
    )
    width = whole.agg(F.max(F.size("vector"))).first()[0] or 0
    padding = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))
    return whole.withColumn("vector", F.when(F.size("vector") < width, F.concat("vector", padding)).otherwise(F.col("vector")))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """A list column as a matrix of doubles."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


class Space:
    """A metric in which the nearest vector to a query is the one with the greatest inner product.

    Each vector gets one more component that brings it to the greatest length of all; a query's is 0.
    """

    def __init__(self, greatest: float):
        self.greatest = greatest
        #: More than rounding can move a distance.
        self.slack = 1e-6 * (1 + greatest)

    def points(self, vectors: np.ndarray) -> np.ndarray:
        squares = np.einsum("ij,ij->i", vectors, vectors)
        return np.column_stack([vectors, np.sqrt(np.maximum(self.greatest**2 - squares, 0))])

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([vectors, np.zeros(len(vectors))])

    def reach(self, query: np.ndarray, score: float) -> float:
        """No vector beyond this distance has the given inner product or a greater one."""
        return np.sqrt(max(query @ query + self.greatest**2 - 2 * score, 0)) + self.slack


def distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", points - centre, points - centre))


class Branch:
    """The pages of one branch, each a node with its centre, radius and distance to the branch's centre."""

    def __init__(self, space: Space, ids: np.ndarray, vectors: np.ndarray, centre: np.ndarray):
        # Doubles hold whole numbers below 2^53 exactly; longer vectors are multiplied as longs.
        self.space, self.centre, self.exact = space, centre, space.greatest**2 < 2**52
        points, self.pages, todo = space.points(vectors), [], [np.arange(len(ids))]
        while todo:
            rows = todo.pop()
            middle = points[rows].mean(axis=0)
            if len(rows) > PAGE_ROWS:
                one = points[rows[np.argmax(distances(points[rows], middle))]]
                other = points[rows[np.argmax(distances(points[rows], one))]]
                halves = rows[np.argsort((points[rows] - middle) @ (other - one), kind="stable")]
                todo += [halves[: len(rows) // 2], halves[len(rows) // 2 :]]
                continue
            away = distances(points[rows], middle)
            self.pages.append((ids[rows], vectors[rows] if self.exact else vectors[rows].astype(np.int64), away, middle))
        self.centres = np.array([p[3] for p in self.pages])
        self.radii = np.array([p[2].max() for p in self.pages])
        self.to_branch = distances(self.centres, centre)

    def nearest(self, ident: int, vector: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the `k` best vectors that score `least` or more, pages nearest first."""
        query = self.space.queries(vector[None])[0]
        whole = vector if self.exact else vector.astype(np.int64)
        ids, scores = np.zeros(0, np.int64), np.zeros(0, whole.dtype)
        reach = self.space.reach(query, least)
        from_branch = np.linalg.norm(query - self.centre)
        near = np.flatnonzero(np.abs(from_branch - self.to_branch) - self.radii <= reach)
        from_page = distances(self.centres[near], query)
        gaps = from_page - self.radii[near]
        for i in np.argsort(gaps, kind="stable"):
            if gaps[i] > reach:
                break
            page_ids, page, away, _ = self.pages[near[i]]
            able = (np.abs(from_page[i] - away) <= reach) & (page_ids != ident)
            found = page[able] @ whole
            ids, scores = np.concatenate([ids, page_ids[able]]), np.concatenate([scores, found])
            if len(ids) > k:
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
            if len(ids) == k:
                reach = min(reach, self.space.reach(query, float(scores.min())))
        return ids, scores


def answers(branch: Branch, asked: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """The nearest vectors of one branch to each row of `asked`."""
    out = []
    for ident, query, least, vector in zip(*(asked.column(c).to_pylist() for c in ("id", "query", "least")), as_matrix(asked.column("vector"))):
        ids, scores = branch.nearest(ident, vector, k, least)
        out.append((np.full(len(ids), ident), np.full(len(ids), query), ids, scores.astype(np.int64)))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "query", "vec_id", "score"])


def search_branches(vectors: DataFrame, asked: DataFrame, space: Space, centres: np.ndarray, k: int) -> DataFrame:
    """Answer each row of `asked` from the `vectors` with the same `branch`, `part` and `block`.

    A task gets the rows of a branch one after another: its vectors, then any number of queries,
    which it answers as they come.
    """
    place = ["branch", "part", "block"]

    def search(batches):
        here, held, branch = None, [], None
        for batch in batches:
            kinds = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in (*place, "is_query")], axis=1)
            changes = np.flatnonzero((kinds[1:] != kinds[:-1]).any(axis=1)) + 1
            for start, stop in zip([0, *changes], [*changes, len(kinds)]):
                rows, key = batch.slice(start, stop - start), tuple(kinds[start][:3])
                if key != here:
                    here, held, branch = key, [], None
                if not kinds[start][3]:
                    held.append((rows.column("id").to_numpy(), as_matrix(rows.column("vector"))))
                elif held:
                    branch = branch or Branch(space, *map(np.concatenate, zip(*held)), centres[key[0]])
                    yield answers(branch, rows, k)

    index = vectors.select(*place, F.lit(False).alias("is_query"), "id", "vector", F.lit(0).cast("long").alias("query"), F.lit(0.0).alias("least"))
    queries = asked.select(*place, F.lit(True).alias("is_query"), "id", "vector", "query", "least")
    dealt = index.union(queries).repartition(*place).sortWithinPartitions(*place, "is_query")
    return dealt.mapInArrow(search, "query_id long, query long, vec_id long, score long")


def best_of(found: DataFrame, k: int) -> DataFrame:
    """The `k` highest scores of each query with their `rank`, ties to the smaller id."""
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_vectors(
    vectors: DataFrame,
    queries: Column,
    k: int = 10,
    ident: str = "vec_id",
    values: str = "embedding",
    scale: int = 1024,
    branch_rows: int = BRANCH_ROWS,
    most_branch_rows: int = MOST_BRANCH_ROWS,
) -> DataFrame:
    """The `k` vectors with the greatest inner product to each row that `queries` selects.

    Components are multiplied by `scale` and rounded down; scores are whole and exact. Returns
    `query_id`, `rank`, `vec_id` and `score`, ties ranked by id. Rows without an id, null vectors,
    those with a null or non-finite component and those of length 2^31 or more after scaling take
    no part; missing components of shorter vectors count as 0. A row is no neighbour of rows with
    its own id. Exact repeats of a query are answered once.

    Branches are the surroundings of up to 2,048 vectors chosen by their hash; each vector belongs
    to the nearest. A query is first answered in its own branch, then in all others that may hold
    something better. Branches, and the queries that one task answers, are split beyond
    `most_branch_rows` rows.
    """
    rows = whole_vectors(vectors, queries, ident, values, scale)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    n_rows, n_asked, longest = rows.agg(F.count("*"), F.count_if("asked"), F.sqrt(F.max(square))).first()
    if not n_asked:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    space = Space(longest)
    n_branches = min(n_rows // branch_rows + 1, MOST_BRANCHES)
    chosen = rows.orderBy(F.xxhash64("id", "vector")).limit(n_branches).select("vector").collect()
    centres = space.points(np.array([r[0] for r in chosen], float).reshape(len(chosen), -1))

    def nearest_centre(batch: pa.Array) -> pa.Array:
        points = space.points(as_matrix(batch))
        nearest = (np.einsum("ij,ij->i", centres, centres) - 2 * points @ centres.T).argmin(axis=1)
        return pa.StructArray.from_arrays([pa.array(nearest), pa.array(distances(points, centres[nearest]))], ["branch", "away"])

    placed = rows.withColumn("place", F.arrow_udf(nearest_centre, "branch long, away double")(F.col("vector")))
    placed = stored(placed.select("id", "vector", "asked", "place.*"))
    radii, n_parts = np.full(len(centres), -np.inf), [1] * len(centres)
    for b in placed.groupBy("branch").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect():
        radii[b["branch"]], n_parts[b["branch"]] = b["radius"], b["n"] // most_branch_rows + 1
    blocks = n_asked // most_branch_rows + 1

    def each(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), n.cast("long") - 1))

    parts = F.get(F.array(*map(F.lit, n_parts)), F.col("branch").cast("int"))
    index = placed.withColumn("part", F.pmod(F.xxhash64("id", "vector"), parts)).withColumn("block", each(F.lit(blocks)))

    def ask(asked: DataFrame) -> DataFrame:
        sent = asked.withColumn("part", each(parts)).withColumn("block", F.pmod(F.col("query"), F.lit(blocks)))
        return best_of(search_branches(index, sent, space, centres, k), k)

    def promising(batch: pa.Array, least: pa.Array) -> pa.Array:
        """Branches that may hold a vector with the given score or a greater one."""
        asked = zip(space.queries(as_matrix(batch)), least.to_pylist())
        return pa.array([np.flatnonzero(distances(centres, q) - radii <= space.reach(q, s)) for q, s in asked], pa.list_(pa.int64()))

    asked = placed.where("asked").select("id", "vector", "branch", F.xxhash64("vector").alias("query")).distinct()
    at_home = stored(ask(asked.withColumn("least", F.lit(float("-inf")))))
    known = at_home.where(F.col("rank") == k).select(F.col("query_id").alias("id"), "query", F.col("score").cast("double").alias("least"))
    left = asked.withColumnRenamed("branch", "home").join(known, ["id", "query"], "left").fillna(float("-inf"), ["least"])
    others = left.withColumn("branch", F.explode(F.arrow_udf(promising, "array<long>")(F.col("vector"), F.col("least")))).where("branch != home")
    return best_of(at_home.drop("rank").union(ask(others).drop("rank")), k).select("query_id", "rank", "vec_id", "score")
