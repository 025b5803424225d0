"""Near copies among embeddings, found by hashing random projections to points of the E8 lattice.

1. Each vector is projected to eight dimensions in several tables and decoded to its nearest lattice point and to the
   nearest point of the lattice's other half, its neighbour. Vectors that meet in a point are compared roughly.
2. Vectors joined by rough matches form clumps. Inside each clump all cosines are computed in double precision.

Groups of any size are compared in pairs of blocks, so a point where many vectors meet is the work of many tasks.
A comparison returns counts and one leader per vector, never pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milkrun.llm.components import connected_components
from milkrun.session import stage

#: Spread of the projections in units of the lattice, for vectors of length one, and how often two vectors at a
#: cosine of 0.93 share a point or a neighbour then. Less similar vectors at 0.3 do so in 6 of 100 cases.
SPREAD, MEETING = 0.45, 0.67
#: The most similar pairs, at 0.93, that all tables together may miss.
MISSED = 0.01
#: Rows from which on a table uses one more lattice, so that groups do not grow with the table.
ROWS_PER_LATTICE = 5_000_000
#: Vectors of a block.
BLOCK = 8192
#: The most that rounding to 8 bits can turn two vectors away from each other, as a difference of cosines.
ROUNDING = 0.064


def nearest_points(y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the nearest point of E8 and the nearest one of its other half, both doubled to whole numbers.

    E8 is the union of D8 (whole numbers with an even sum) and D8 shifted by one half.
    """

    def d8(x: np.ndarray) -> np.ndarray:
        point = np.rint(x)
        odd = np.flatnonzero(point.sum(1) % 2)
        rest = (x - point)[odd]
        worst = np.abs(rest).argmax(1)
        point[odd, worst] += np.where(rest[np.arange(len(odd)), worst] >= 0, 1, -1)
        return point

    whole, half = d8(y), d8(y - 0.5) + 0.5
    closer = (((y - whole) ** 2).sum(1) <= ((y - half) ** 2).sum(1))[:, None]
    return tuple((2 * np.where(c, whole, half)).astype("<i2") for c in (closer, ~closer))


def lattice_plan(rows: int) -> tuple[int, int]:
    """(tables, lattices of each table) for so many rows."""
    lattices = 1 + int(math.log(max(rows, 1) / ROWS_PER_LATTICE, 50) + 1) if rows > ROWS_PER_LATTICE else 1
    return math.ceil(math.log(MISSED) / math.log(1 - MEETING ** lattices)), lattices


def _matrix(column: pa.Array, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def cells(vectors: DataFrame, size: int, tables: int, lattices: int) -> DataFrame:
    """(cell, row, v): every vector, rounded to 8 bits, at each lattice point it is compared at."""
    project = np.random.default_rng(8).normal(0, SPREAD, (tables, lattices, size, 8))

    def run(batches):
        for batch in batches:
            x = _matrix(batch.column("v"), "<f8")
            prefix = [str(label).encode() for label in batch.column("label").to_pylist()]
            small = np.rint(x / np.abs(x).max(1, keepdims=True) * 127).astype(np.int8) if len(x) else x
            payload = pa.array([v.tobytes() for v in small], pa.binary())
            for t in range(tables):
                found = [nearest_points(x @ project[t, g]) for g in range(lattices)]
                for choice in range(2 ** lattices):
                    points = np.hstack([found[g][choice >> g & 1] for g in range(lattices)])
                    keys = [xxhash.xxh3_64_intdigest(p.tobytes() + l, seed=t) - 2**63 for p, l in zip(points, prefix)]
                    yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), batch.column("row"), payload], ["cell", "row", "v"])

    return vectors.select("row", "label", "v").mapInArrow(run, "cell long, row long, v binary")


def _leaders(near: np.ndarray) -> np.ndarray:
    """The first row of each connected part of a symmetric table of links."""
    leader = np.full(len(near), -1)
    for start in range(len(near)):
        if leader[start] < 0:
            reached = new = np.array([start])
            leader[start] = start
            while len(new):
                new = np.flatnonzero(near[new].any(0) & (leader < 0))
                leader[new] = start
    return leader


def compare_groups(rows: DataFrame, group: str, dtype: str, cosine: float) -> DataFrame:
    """(row, leader, n) for the linked vectors of each group: n links, and the lowest row reached by links, both within two blocks.

    The n of a row add up to its links in the group. Each pair of rows of a group is compared once, unless it meets in two groups.
    """
    sizes = rows.groupBy(group).count().where("count > 1").select(group, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    placed = rows.join(sizes, group).withColumn("own", F.pmod(F.xxhash64("row"), "blocks").cast("int"))
    spread = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        group, F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "own", "row", "v")

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("row")
        x = _matrix(table.column("v"), dtype).astype("<f8" if dtype == "<f8" else "<f4")
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        ids, own = table.column("row").to_numpy(), table.column("own").to_numpy()
        near = np.empty((len(x), len(x)), bool)
        for at in range(0, len(x), 1024):
            near[at:at + 1024] = x[at:at + 1024] @ x.T >= cosine
        np.fill_diagonal(near, False)
        if table.column("first")[0].as_py() != table.column("second")[0].as_py():
            near &= own[:, None] != own
        n = near.sum(1)
        linked = np.flatnonzero(n)
        return pa.table({"row": ids[linked], "leader": ids[_leaders(near)[linked]], "n": n[linked]})

    return spread.groupBy(group, "first", "second").applyInArrow(compare, "row long, leader long, n long")


def link_near_vectors(embeddings: DataFrame, cosine: float = 0.93) -> DataFrame:
    """One row per vector: vec_id, n_links (other vectors of its label within the cosine), component_id and kept.

    component_id is the smallest vec_id that links reach, the own one without links; the vector with this id is kept.
    Vectors that are null, zero or hold a null or non-finite component link with nothing, nor do those without a label.
    Shorter vectors count as if filled with zeros. Repeated rows link with each other; a null vec_id names no component.
    The projections are made for a cosine of 0.93 or more: lower ones raise the share of missed links.
    """
    listed = stage(embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("x")).withColumn(
        "row", F.monotonically_increasing_id()), "vectors")
    sound = F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists("x", lambda c: c != 0)
    usable = listed.where(F.col("label").isNotNull() & F.col("x").isNotNull() & sound)
    rows, size = usable.agg(F.count("*"), F.max(F.size("x"))).first()
    links = listed.sparkSession.createDataFrame([], "row long, n long, component long")
    if rows:
        vectors = _unit_vectors(usable, size)
        rough = compare_groups(cells(vectors, size, *lattice_plan(rows)), "cell", "i1", cosine - ROUNDING)
        clumps = connected_components(rough.select(F.col("row").alias("a"), F.col("leader").alias("b")).distinct())
        members = stage(vectors.join(clumps.toDF("row", "clump"), "row"), "clumps")
        exact = stage(compare_groups(members, "clump", "<f8", cosine), "links")
        joined = connected_components(exact.select(F.col("row").alias("a"), F.col("leader").alias("b")).distinct()).toDF("row", "component")
        links = exact.groupBy("row").agg(F.sum("n").alias("n")).join(joined, "row")
    named = stage(listed.select("row", "vec_id").join(links, "row", "left"), "linked-vectors")
    least = named.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("least"))
    component = F.coalesce("least", "vec_id")
    return named.join(least, "component", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, component.isNull()).alias("kept"))


def _unit_vectors(rows: DataFrame, size: int) -> DataFrame:
    """(row, label, v): vectors of length one, filled to ``size`` components, as raw doubles."""

    def run(batches):
        for batch in batches:
            lists = batch.column("x")
            x = np.zeros((len(lists), size))
            lengths = np.diff(lists.offsets.to_numpy())
            x[np.arange(size) < lengths[:, None]] = lists.flatten().to_numpy()
            x /= np.abs(x).max(1, keepdims=True)  # keeps the squares of huge and tiny components finite
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("label"), pa.array([v.tobytes() for v in x], pa.binary())], ["row", "label", "v"])

    return rows.select("row", F.col("label").cast("string"), "x").mapInArrow(run, "row long, label string, v binary")


def link_near_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies in the ``embeddings`` table: cosine 0.93 within a label."""
    return link_near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
