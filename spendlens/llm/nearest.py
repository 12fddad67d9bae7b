"""Nearest neighbours of embeddings by low-dimensional stable projections.

A few random projections onto normal directions keep distances: the squared
distance of two projected vectors, over that of the vectors themselves, follows a
chi-square law.  A kd-tree over the projected vectors gives neighbours in order of
their projected distance.  Each is verified by its true cosine, and the search ends
as soon as the law makes it unlikely that a nearer vector is still to come.

On a cluster the upper levels of the tree are cells, each searched by tasks of its
own.  A query first searches its home cell, which tells how far its neighbours are
at most, and then only the cells at which the same test does not stop it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.store import beside, settle
from spendlens.llm.vectors import unit_of

#: Directions projected onto; an even number, for which the law has a short form.
DIRECTIONS = 8
#: The chance with which a neighbour at the border is not missed.
CONFIDENCE = 0.98
#: Vectors that the cells are laid out by; all vectors are then searched.
SAMPLE = 100_000
#: Vectors for each cell, and the most cells that the sample can tell apart.
CELL = 8_192
MOST_CELLS = 4_096
#: Vectors, and queries, in one search: larger cells are searched in blocks.
BLOCK = 32_768
ASKED = 4_096
#: Vectors in a leaf of the tree within a task.
LEAF = 64


def chance_within(ratio: float) -> float:
    """The chi-square distribution of ``DIRECTIONS`` degrees: how likely a value up to ``ratio`` is."""
    half = ratio / 2
    return 1 - math.exp(-half) * sum(half**i / math.factorial(i) for i in range(DIRECTIONS // 2))


def stopping_ratio(confidence: float) -> float:
    """The value that :func:`chance_within` gives ``confidence``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chance_within(middle) < confidence else (low, middle)
    return high


def project(units: np.ndarray) -> np.ndarray:
    """``units`` on the random directions, which depend on their width alone."""
    width = units.shape[1]
    return units @ np.random.default_rng(width).normal(size=(width, DIRECTIONS))


class Splits:
    """A kd-tree of ``2 ** depth`` cells: every node halves its points where they spread most."""

    def __init__(self, points: np.ndarray, depth: int) -> None:
        self.depth = depth
        self.axis = np.zeros(2**depth - 1, int)
        self.border = np.zeros(2**depth - 1)
        self.low = np.full((2 ** (depth + 1) - 1, DIRECTIONS), -np.inf)
        self.high = -self.low
        parts = {0: points}
        for node in range(2**depth - 1):
            here = parts.pop(node)
            if len(here):
                self.axis[node] = np.ptp(here, axis=0).argmax()
                self.border[node] = np.median(here[:, self.axis[node]])
            axis, border = self.axis[node], self.border[node]
            above = here[:, axis] > border
            for child, inside in ((2 * node + 1, ~above), (2 * node + 2, above)):
                parts[child] = here[inside]
                self.low[child], self.high[child] = self.low[node], self.high[node]
            self.high[2 * node + 1, axis] = self.low[2 * node + 2, axis] = border
        self.low, self.high = self.low[2**depth - 1 :], self.high[2**depth - 1 :]

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), int)
        for _ in range(self.depth):
            above = points[np.arange(len(points)), self.axis[node]] > self.border[node]
            node = 2 * node + 1 + above
        return node - (2**self.depth - 1)


def away(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each box (points by boxes)."""
    out = np.zeros((len(points), len(low)))
    for d in range(points.shape[1]):
        at = points[:, d, None]
        out += np.maximum(np.maximum(low[:, d] - at, at - high[:, d]), 0) ** 2
    return out


def farthest(scores: np.ndarray, copies: np.ndarray, wanted: int) -> float:
    """Squared distance within which ``wanted`` vectors are known; ``scores`` fall."""
    enough = np.searchsorted(np.cumsum(copies), wanted)
    return max(0.0, 2 - 2 * float(scores[enough])) if enough < len(scores) else math.inf


def search(units: np.ndarray, copies: np.ndarray, asked: np.ndarray, radius: np.ndarray, wanted: int, ratio: float):
    """The vectors nearest to each of ``asked``: rows of ``asked``, rows of ``units`` and cosines.

    ``copies`` says how many vectors each row stands for.  Only vectors closer
    than ``radius`` (squared) matter; the radius shrinks as neighbours are found.
    """
    points = project(units)
    tree = Splits(points, max(0, math.ceil(math.log2(len(units) / LEAF))))
    leaf = tree.cell_of(points)
    order = np.argsort(leaf, kind="stable")
    units, copies, points = units[order], copies[order], points[order]
    _, first, held = np.unique(leaf[order], return_index=True, return_counts=True)
    apart = away(project(asked), np.minimum.reduceat(points, first), np.maximum.reduceat(points, first))
    found = []
    for i, vector in enumerate(asked):
        leaves = np.argsort(apart[i], kind="stable")
        near = apart[i][leaves]
        rows, scores, limit = np.zeros(0, int), np.zeros(0), radius[i]
        at, step = 0, 1
        while at < len(leaves) and near[at] <= ratio * limit + 1e-9:
            # The next few leaves, or as many of them as the test admits.
            some = leaves[at : at + step][near[at : at + step] <= ratio * limit + 1e-9]
            new = np.concatenate([np.arange(first[x], first[x] + held[x]) for x in some])
            rows, scores = np.concatenate([rows, new]), np.concatenate([scores, units[new] @ vector])
            if len(rows) > wanted:
                # Equal scores stay together, so that the smaller id can win.
                least = np.partition(scores, -wanted)[-wanted]
                rows, scores = rows[scores >= least], scores[scores >= least]
            falling = np.argsort(-scores, kind="stable")
            rows, scores = rows[falling], scores[falling]
            limit = min(limit, farthest(scores, copies[rows], wanted))
            at, step = at + len(some), step * 2
        found.append((np.full(len(rows), i), order[rows], scores))
    return tuple(np.concatenate(part) for part in zip(*found))


def find_nearest(
    vectors: DataFrame, asked: Column, count: int = 5, confidence: float = CONFIDENCE, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``count`` vectors of largest cosine to each vector for which ``asked`` holds.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double
    precision; ties go to the smaller id.  All other rows are candidates, and all
    are given if there are fewer than ``count``.

    A vector just as far as the last neighbour found is missed with a chance of at
    most 1 - ``confidence``, a nearer one with less.

    Vectors that are null, zero or hold null or non-finite numbers take no part,
    nor do rows without an id; vectors of different lengths are not compared.
    Repeated rows count once.  An id with several vectors is searched for each of
    them, and never finds itself.  Other columns play no part.  An empty table
    gives an empty result.
    """
    unit = F.col("unit")
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.coalesce(asked, F.lit(False)).alias("asked"), unit_of(F.col(vector_col)).alias("unit"))
    # Equal vectors are searched for, and found, as one.
    same = F.concat(F.hex(F.xxhash64(F.lit(1), unit)), F.hex(F.xxhash64(F.lit(2), unit)))
    rows = settle(rows.where("vec_id IS NOT NULL AND unit IS NOT NULL").withColumn("same", same))
    ids = rows.select("vec_id", "same").distinct()
    # The smallest ids stand for all copies: no result can need more.
    first = ids.withColumn("turn", F.row_number().over(Window.partitionBy("same").orderBy("vec_id"))).where(F.col("turn") <= count + 1)
    distinct = settle(
        rows.groupBy("same")
        .agg(F.max("asked").alias("asked"), F.first("unit").alias("unit"))
        .join(first.groupBy("same").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "same")
    )
    parts = [
        _searched(distinct.where(F.size("unit") == width), count + 1, stopping_ratio(confidence))
        for (width,) in distinct.select(F.size("unit")).distinct().collect()
    ]
    if not parts:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    matches = found.groupBy("same").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id"))).alias("matches"))
    queries = rows.where("asked").select(F.col("vec_id").alias("query_id"), "same").distinct()
    others = F.slice(F.filter("matches", lambda m: m["vec_id"] != F.col("query_id")), 1, count)
    return (
        queries.join(beside(settle(matches)), "same")
        .select("query_id", F.posexplode(others).alias("at", "m"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "m.vec_id", (-F.col("m.less")).alias("score"))
    )


def _best(found: DataFrame, wanted: int) -> DataFrame:
    """The first ``wanted`` finds of each query."""
    order = Window.partitionBy("same").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= wanted).drop("turn")


def _searched(distinct: DataFrame, wanted: int, ratio: float) -> DataFrame:
    """same, vec_id and score of the ``wanted`` vectors nearest to each one asked for, itself included."""
    count = distinct.count()
    depth = max(0, math.ceil(math.log2(min(MOST_CELLS, count / CELL))))
    share = math.ceil(min(1.0, SAMPLE / count) * 1_000_000)

    def projected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"point": list(project(np.stack(batch["unit"])))})

    sample = distinct.where(F.pmod(F.xxhash64("same"), F.lit(1_000_000)) < share).select("unit") if depth else distinct.limit(0).select("unit")
    points = sample.mapInPandas(projected, "point array<double>").toPandas()["point"]
    cells = Splits(np.stack(points) if len(points) else np.zeros((0, DIRECTIONS)), depth)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(cell=cells.cell_of(project(np.stack(batch["unit"]))))

    id_type = distinct.schema["ids"].dataType.simpleString()
    columns = f"same string, asked boolean, unit array<double>, ids {id_type}"
    placed = settle(distinct.select("same", "asked", "unit", "ids").mapInPandas(place, f"{columns}, cell long"))
    queries = placed.where("asked").select("same", "unit", "cell", F.lit(math.inf).alias("radius"))
    found = settle(_best(_in_cells(placed, queries, wanted, ratio), wanted))
    if depth == 0:
        return found

    # The last of enough finds bounds how far a neighbour can be.
    known = found.groupBy("same").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))
    bound = F.when(F.col("n") >= wanted, F.greatest(F.lit(0.0), 2 - 2 * F.col("least"))).otherwise(math.inf)
    bounded = queries.drop("radius").join(known.select("same", bound.alias("radius")), "same")

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                apart = away(project(np.stack(batch["unit"])), cells.low, cells.high)
                visits = apart <= ratio * batch["radius"].to_numpy()[:, None] + 1e-9
                visits[np.arange(len(batch)), batch["cell"]] = False
                row, cell = np.nonzero(visits)
                yield batch.iloc[row].assign(cell=cell)

    visits = settle(bounded.select("same", "unit", "cell", "radius").mapInPandas(visit, "same string, unit array<double>, cell long, radius double"))
    return settle(_best(found.union(_in_cells(placed, visits, wanted, ratio)), wanted))


def _in_cells(placed: DataFrame, queries: DataFrame, wanted: int, ratio: float) -> DataFrame:
    """What each query finds in its cell, every block of queries meeting every block of vectors."""
    sizes = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("rows"))
    asked = queries.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / ASKED).alias("cols"))
    blocks = beside(settle(sizes.join(asked, "cell")))
    here, every = F.xxhash64("same"), lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    id_type = placed.schema["ids"].dataType.simpleString()
    columns = ["cell", "row", "col", "same", "unit", "ids", "radius"]
    vectors = placed.join(blocks, "cell").withColumn("row", F.pmod(here, "rows")).withColumn("col", every("cols"))
    seekers = queries.join(blocks, "cell").withColumn("col", F.pmod(here, "cols")).withColumn("row", every("rows"))
    both = vectors.withColumn("radius", F.lit(None).cast("double")).select(columns).union(
        seekers.withColumn("ids", F.lit(None).cast(id_type)).select(columns)
    )

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        seeks = block["radius"].notna().to_numpy()
        some, ask = block[~seeks], block[seeks]
        if some.empty or ask.empty:
            return pd.DataFrame({"same": [], "vec_id": [], "score": []})
        query, row, score = search(
            np.stack(some["unit"]), some["ids"].str.len().to_numpy(), np.stack(ask["unit"]), ask["radius"].to_numpy(), wanted, ratio
        )
        out = pd.DataFrame({"same": ask["same"].to_numpy()[query], "vec_id": some["ids"].to_numpy()[row], "score": score})
        return out.explode("vec_id")

    vec_id = id_type.removeprefix("array<").removesuffix(">")
    return both.groupBy("cell", "row", "col").applyInPandas(compare, f"same string, vec_id {vec_id}, score double")
