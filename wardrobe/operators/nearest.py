"""Exact nearest neighbours of vectors, with pivots that rule out most of the points.

A bounded number of points become pivots. Every point belongs to the cell of its
nearest pivot and, by its distance to it, to one of the cell's rings. For a query,
two facts give the least distance at which a ring can hold a point: the triangle
inequality for the ring's edges, and that points of a cell are nearer to its pivot
than to the query's own. A first pass searches the ring around each query and so
finds how far its neighbours can be at most. A second one searches only those other
rings that can hold a nearer point.

The index is one row per ring, whatever the number of points. Large rings and rings
that very many queries visit are cut into slices and chunks, so every task compares a
bounded number of vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardrobe.session import ensure_checkpoint_dir, ship_package

RINGS = 64  # at most, for each pivot
UNIT_ROWS = 4096  # points, and queries, that one comparison takes at most on average
FOUND = "query_id bigint, neighbour_id bigint, squared double"


def vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Matrix of a list column whose rows have equal lengths and no nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All squared distances between the rows of two matrices; exact for pixels."""
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2.0 * (a @ b.T), 0.0)


@dataclass(frozen=True)
class PivotIndex:
    """Pivots and, for each ring: its number, size, and least and greatest distance to the pivot."""

    pivots: np.ndarray
    width: float
    ring: np.ndarray
    size: np.ndarray
    near: np.ndarray
    far: np.ndarray

    def place(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ring of each point and its distance to the pivot."""
        squared = squared_distances(x, self.pivots)
        cell = squared.argmin(axis=1)
        distance = np.sqrt(squared[np.arange(len(x)), cell])
        return cell * RINGS + np.minimum(distance / self.width, RINGS - 1).astype(np.int64), distance

    def least_distances(self, x: np.ndarray) -> np.ndarray:
        """Distance from each query to each ring below which the ring holds no point."""
        squared = squared_distances(x, self.pivots)
        own, cell = squared.argmin(axis=1), self.ring // RINGS
        to_pivot = np.sqrt(squared)[:, cell]
        apart = np.sqrt(squared_distances(self.pivots, self.pivots))[own][:, cell]
        beyond = squared[:, cell] - squared[np.arange(len(x)), own][:, None]
        beyond = np.divide(beyond, 2.0 * apart, out=np.zeros_like(apart), where=apart > 0)
        least = np.maximum.reduce([to_pivot - self.far, self.near - to_pivot, beyond])
        return least - 1e-9 * (1.0 + to_pivot)  # more than rounding can add

    def visits(self, x: np.ndarray, k: int, reach: np.ndarray | None) -> list[np.ndarray]:
        """Rings to search: the nearest with ``k`` points in all, or else all others within ``reach``."""
        out = []
        for low in range(0, len(x), 256):
            least = self.least_distances(x[low : low + 256])
            order = np.argsort(least, axis=1, kind="stable")
            before = np.cumsum(self.size[order], axis=1) - self.size[order]
            for row, (rings, held) in enumerate(zip(order, before < k, strict=True)):
                if reach is not None:
                    held = ~held & (least[row, rings] <= reach[low + row])
                out.append(self.ring[rings[held]])
        return out


def _build(points: DataFrame, pivots: int) -> PivotIndex | None:
    rows = points.orderBy(F.xxhash64("id"), "id").limit(pivots).select("vector").collect()
    if not rows:
        return None
    centres = np.unique(np.array([r["vector"] for r in rows], dtype=np.float64), axis=0)
    between = squared_distances(centres, centres)
    np.fill_diagonal(between, np.inf)
    width = float(np.sqrt(np.median(between.min(axis=1)))) / 4 if len(centres) > 1 else 1.0
    none = np.zeros(0)
    index = PivotIndex(centres, width, none, none, none, none)
    rings = (
        _placed(points.select("vector"), index)
        .groupBy("ring")
        .agg(F.count("*").alias("size"), F.min("distance").alias("near"), F.max("distance").alias("far"))
        .orderBy("ring")
        .toPandas()
    )
    return PivotIndex(centres, width, *(rings[c].to_numpy() for c in ("ring", "size", "near", "far")))


def _placed(points: DataFrame, index: PivotIndex) -> DataFrame:
    shared = points.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf("ring bigint, distance double")
    def place(column: pa.Array) -> pa.Array:
        ring, distance = shared.value.place(vectors(column))
        return pa.StructArray.from_arrays([pa.array(ring), pa.array(distance)], ["ring", "distance"])

    return points.withColumn("place", place("vector")).select(*points.columns, "place.*")


def _with_visits(queries: DataFrame, index: PivotIndex, k: int) -> DataFrame:
    """One row for each query and ring to search, within ``reach`` where the queries have one."""
    shared = queries.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf("array<bigint>")
    def first(column: pa.Array) -> pa.Array:
        return pa.array(shared.value.visits(vectors(column), k, None), pa.list_(pa.int64()))

    @F.arrow_udf("array<bigint>")
    def others(column: pa.Array, reach: pa.Array) -> pa.Array:
        reach = reach.to_numpy(zero_copy_only=False)
        return pa.array(shared.value.visits(vectors(column), k, reach), pa.list_(pa.int64()))

    visits = others("vector", "reach") if "reach" in queries.columns else first("vector")
    return queries.select("id", "vector", F.explode(visits).alias("ring"))


def _compare(k: int):
    def compare(queries: pa.Table, points: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(queries) and len(points):
            ids = points["id"].to_numpy()
            own, x = queries["id"].to_numpy(), vectors(points["vector"])
            asked = vectors(queries["vector"])
            for low in range(0, len(own), 512):
                squared = squared_distances(asked[low : low + 512], x)
                last = min(k, len(ids)) - 1
                close = squared <= np.partition(squared, last, axis=1)[:, last : last + 1]
                row, at = np.nonzero(close)
                order = np.lexsort((ids[at], squared[row, at], row))
                row, at = row[order], at[order]
                rank = np.arange(len(row)) - np.searchsorted(row, row)
                row, at = row[rank < k], at[rank < k]
                found.append((own[low + row], ids[at], squared[row, at]))
        names = ["query_id", "neighbour_id", "squared"]
        return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=names)

    return compare


def _search(queries: DataFrame, points: DataFrame, index: PivotIndex, k: int) -> DataFrame:
    """The nearest points of each query in each part of the rings that it visits."""
    spark = queries.sparkSession
    visits = _with_visits(queries, index, k)
    sizes = dict(zip(index.ring.tolist(), index.size.tolist(), strict=True))
    asked = visits.groupBy("ring").count().collect()  # at most one row for each ring of the index
    work = [(r["ring"], 1 + sizes[r["ring"]] // UNIT_ROWS, 1 + r["count"] // UNIT_ROWS) for r in asked]
    work = F.broadcast(spark.createDataFrame(work, "ring bigint, slices bigint, chunks bigint"))

    def parts(count: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    def part(count: str):
        return F.pmod(F.xxhash64("id"), F.col(count))

    unit = ["ring", "slice", "chunk"]
    left = visits.join(work, "ring").select("id", "vector", "ring", part("chunks").alias("chunk"), parts("slices").alias("slice"))
    right = _placed(points, index).join(work, "ring")
    right = right.select("id", "vector", "ring", part("slices").alias("slice"), parts("chunks").alias("chunk"))
    return left.groupBy(*unit).cogroup(right.groupBy(*unit)).applyInArrow(_compare(k), FOUND)


def nearest_neighbours(queries: DataFrame, points: DataFrame, k: int = 5, pivots: int = 256) -> DataFrame:
    """The ``k`` points nearest to each query: ``query_id, rank, neighbour_id, distance``.

    Both tables have a unique ``id`` and a ``vector`` of numbers, all of one length.
    Distances are Euclidean; of equal ones the smaller id comes first. The result is
    exact. With fewer than ``k`` points every query gets them all.
    """
    spark = queries.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    # Aliases keep the two apart where both are the same table.
    queries = queries.select(F.col("id").alias("id"), F.col("vector").alias("vector")).checkpoint()
    points = points.select("id", "vector").checkpoint()
    index = _build(points, pivots)
    if index is None:
        return spark.createDataFrame([], "query_id bigint, rank int, neighbour_id bigint, distance double")
    near = _search(queries, points, index, k).checkpoint()
    best = F.slice(F.sort_array(F.collect_list("squared")), 1, k)
    reach = near.groupBy("query_id").agg(best.alias("best"))
    reach = reach.select("query_id", F.when(F.size("best") == k, F.sqrt(F.element_at("best", -1))).otherwise(float("inf")).alias("reach"))
    open_queries = queries.join(reach, queries["id"] == reach["query_id"]).select("id", "vector", "reach")
    found = near.union(_search(open_queries, points, index, k))
    order = Window.partitionBy("query_id").orderBy("squared", "neighbour_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "neighbour_id", F.sqrt("squared").alias("distance"))
