"""Near-duplicates among embeddings.

Spherical k-means (k-means by cosine) gives each vector a home cell.  Vectors
are compared within cells, in blocks, by matrix products.  So that no pair is
lost between cells, a vector also visits every other cell in which a vector
close enough to be linked could live.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.components import connected_components
from spendlens.llm.store import settle
from spendlens.llm.words import bind

#: Vectors that k-means learns its cells from; all vectors are then assigned.
SAMPLE = 20_000
#: The square root of the number of vectors over this is the number of cells:
#: 7 for 50,000 vectors and 1,000 for a billion.
#: More cells mean smaller ones, but also more visits between them.
SPREAD = 1_000
#: Vectors on either side of one matrix product.
BLOCK = 2_048


def unit_of(vector: Column) -> Column:
    """``vector`` scaled to length 1 in double precision; null if it has no direction.

    That is so for null and zero vectors and for those with null or non-finite
    numbers.
    """

    def scaled(numbers: Column) -> Column:
        # Dividing by the largest number first keeps the squares in range.
        even = bind(F.array_max(F.transform(numbers, F.abs)), lambda top: F.transform(numbers, lambda x: x / top))
        return bind(even, lambda v: bind(F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x)), lambda n: F.transform(v, lambda x: x / n)))

    numbers = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite & F.exists(numbers, lambda x: x != 0), bind(numbers, scaled))


def fit_cells(units: DataFrame, count: int, seed: int = 7) -> np.ndarray:
    """Centres of the square root of ``count / SPREAD`` cells, of length 1, from a sample of ``SAMPLE`` vectors."""
    share = min(1.0, SAMPLE / max(count, 1))
    sample = units.where(F.pmod(F.xxhash64("unit", F.lit(seed)), F.lit(1_000_000)) < math.ceil(share * 1_000_000))
    cells = max(1, round(math.sqrt(count / SPREAD)))
    if cells == 1:
        return np.zeros((1, 1))
    data = sample.select(array_to_vector("unit").alias("features"))
    model = KMeans(k=cells, distanceMeasure="cosine", seed=seed, maxIter=10).fit(data)
    centres = np.array(model.clusterCenters())
    return centres / np.linalg.norm(centres, axis=1, keepdims=True)


def cells_of(units: np.ndarray, centres: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's home cell, and which cells it must visit (rows by cells).

    Linked vectors are at most d = sqrt(2 - 2 * least) apart.  One at home in
    cell b is on b's side of the border with cell a, so its partner can't lie
    deeper than d inside a.
    """
    if len(centres) == 1:
        return np.zeros(len(units), int), np.ones((len(units), 1), bool)
    near = units @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    reach = math.sqrt(max(0.0, 2 - 2 * least)) + 1e-6
    return home, near[np.arange(len(units)), home][:, None] - near <= reach * apart[home] + 1e-9


def linked_in_block(home: pd.DataFrame, other: pd.DataFrame, least: float) -> pd.DataFrame:
    """How many copies each vector of ``home`` is linked to in ``other``, and who belongs together.

    ``group`` is the smallest vec_id that links inside this block pair reach.
    """
    close = np.stack(home["unit"]) @ np.stack(other["unit"]).T >= least
    ids, others = home["vec_id"].to_numpy(), other["vec_id"].to_numpy()
    links = close @ other["copies"].to_numpy()
    rows, cols = np.nonzero(close)
    group, reached = ids.copy(), others.copy()
    while True:
        before = group.copy(), reached.copy()
        np.minimum.at(reached, cols, group[rows])
        np.minimum.at(group, rows, reached[cols])
        if (group == before[0]).all() and (reached == before[1]).all():
            break
    return pd.DataFrame(
        {
            "vec_id": np.concatenate([ids, others]),
            "links": np.concatenate([links, np.zeros(len(others), np.int64)]),
            "group": np.concatenate([group, reached]),
        }
    )


def link_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Group embeddings of equal label whose cosine is at least ``least``.

    ``vectors`` has vec_id, embedding and label.  Returns vec_id, n_links
    (other vectors linked directly), component_id (the smallest vec_id that
    links reach) and kept (whether that is the vector itself).

    Vectors that are null, zero or hold null or non-finite numbers, and those
    without a label, link with nothing; so do vectors of different lengths.
    Repeated rows count as vectors of their own.  Other columns play no part.
    An empty table gives an empty result.
    """
    table = vectors.select("vec_id", "label", unit_of(F.col("embedding")).alias("unit"))
    # Equal vectors are compared once and counted as often as they occur.
    text = F.concat_ws(",", F.transform("unit", lambda x: x.cast("string")))
    table = settle(table.withColumn("same", F.sha2(text.cast("binary"), 256)))
    able = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("unit").isNotNull()
    distinct = settle(
        table.where(able)
        .groupBy("label", "same")
        .agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("unit").alias("unit"))
    )
    found = distinct.select(F.col("first").alias("vec_id"), F.lit(0).cast("long").alias("links"), F.col("first").alias("group"))
    for (width,) in distinct.select(F.size("unit")).distinct().collect():
        found = found.union(_linked(distinct.where(F.size("unit") == width), least))
    found = settle(found)
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("group").alias("b")))
    summary = settle(
        distinct.select("label", "same", "first")
        .join(links, F.col("first") == links["vec_id"])
        .join(groups, F.col("first") == groups["node"], "left")
        .select("label", "same", (F.col("links") - 1).alias("n_links"), F.coalesce("component", "first").alias("component"))
    )
    linked = table.where(able).join(summary, ["label", "same"]).select("vec_id", "n_links", "component")
    alone = table.where(~able).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component"))
    return linked.union(alone).select(
        "vec_id",
        "n_links",
        F.col("component").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.col("component"), F.lit(True)).alias("kept"),
    )


def _linked(distinct: DataFrame, least: float) -> DataFrame:
    """vec_id, links and group of vectors of one width, compared cell by cell."""
    count = distinct.count()
    centres = fit_cells(distinct, count)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            home, visits = cells_of(np.stack(batch["unit"]), centres, least)
            rows, cells = np.nonzero(visits)
            out = batch.iloc[rows].reset_index(drop=True)
            yield out.assign(cell=cells, home=home[rows] == cells)

    placed = settle(
        distinct.select("label", F.col("first").alias("vec_id"), "copies", "unit").mapInPandas(
            place, "label int, vec_id long, copies long, unit array<double>, cell int, home boolean"
        )
    )
    sizes = placed.groupBy("label", "cell").agg(
        F.ceil(F.sum(F.col("home").cast("int")) / BLOCK).alias("rows"), F.ceil(F.count(F.lit(1)) / BLOCK).alias("cols")
    )
    sized = placed.join(settle(sizes), ["label", "cell"]).where("rows > 0")
    # Each block of a cell's own vectors meets each block of all its vectors.
    spread = F.xxhash64("vec_id")
    rows, cols = F.sequence(F.lit(0).cast("long"), F.col("rows") - 1), F.sequence(F.lit(0).cast("long"), F.col("cols") - 1)
    columns = ["label", "cell", "row", "col", "home", "vec_id", "copies", "unit"]
    own = sized.where("home").withColumn("row", F.pmod(spread, "rows")).withColumn("col", F.explode(cols))
    every = sized.withColumn("home", F.lit(False)).withColumn("col", F.pmod(spread, "cols")).withColumn("row", F.explode(rows))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        home = block["home"].to_numpy()
        if home.all() or not home.any():
            return pd.DataFrame({"vec_id": [], "links": [], "group": []}, dtype="int64")
        return linked_in_block(block[home], block[~home], least)

    return (
        own.select(columns)
        .union(every.select(columns))
        .groupBy("label", "cell", "row", "col")
        .applyInPandas(compare, "vec_id long, links long, group long")
    )
