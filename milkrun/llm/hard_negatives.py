"""Mine hard negatives: for an anchor and each of its positives, rows of other labels that are almost as similar.

The search uses a tree of hyperplanes with many branches. Each node holds split points, and a row goes to the nearest one. A split
point also knows how near and how far the rows of every branch lie from it. A window of wanted scores is a
ring around the anchor; a branch is left out if the ring misses its range of distances from any split point.
The leaves that remain are searched exactly, so the tree only saves work and never changes a result.

The tree is grown from a bounded sample, the ranges are measured on all rows. Anchors are sent to the leaves
they need; large leaves are cut into blocks and many anchors into chunks, so no task holds an unbounded group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milkrun.session import stage

#: Rows from which the tree is grown. They also give each anchor a first bound for its best scores.
SAMPLE = 8192
BRANCHES = 8
#: Rows of a leaf that is not split further, also of a block, and anchors that one task compares with a block.
LEAF_ROWS, CHUNK = 65_536, 100_000
#: Scores held at once while a leaf is searched.
SCORES = 4_000_000
FAR = 2**62


def distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x * x).sum(1)[:, None] + (points * points).sum(1) - 2 * (x @ points.T), 0))


class SplitTree:
    """Nodes with split points; a child is another node or, as ``-1 - leaf``, a leaf."""

    def __init__(self, sample: np.ndarray, rows: int, leaf_rows: int):
        self.points: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaf_sizes: list[float] = []
        each = rows / max(len(sample), 1)
        self._grow(sample, each, leaf_rows, np.random.default_rng(1))
        shape = (len(self.points), BRANCHES, BRANCHES)
        #: Nearest and farthest distance from a split point to the rows of a branch, and the lengths of its rows.
        self.near, self.far = np.full(shape, np.inf), np.full(shape, -np.inf)
        self.short, self.long = np.full(shape[:2], np.inf), np.full(shape[:2], -np.inf)

    def _grow(self, sample: np.ndarray, each: float, leaf_rows: int, random: np.random.Generator) -> int:
        node = len(self.points)
        tried = sample[random.permutation(len(sample))[:3 * BRANCHES]]
        chosen = tried[:1]
        while 0 < len(chosen) < BRANCHES:  # the candidate farthest from those chosen
            gap = distances(tried, chosen).min(1)
            if not gap.max():
                break
            chosen = np.vstack([chosen, tried[gap.argmax()]])
        self.points.append(chosen)
        self.children.append([])
        nearest = distances(sample, chosen).argmin(1)
        for branch in range(len(chosen)):
            part = sample[nearest == branch]
            if len(part) * each > leaf_rows and len(part) >= 4 * BRANCHES and len(chosen) > 1 and (part != part[0]).any():
                child = self._grow(part, each, leaf_rows, random)
            else:
                self.leaf_sizes.append(len(part) * each)
                child = -len(self.leaf_sizes)
            self.children[node].append(child)
        return node

    def visits(self, x: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(node, rows that pass it, their distances from its split points, the branches they take)."""
        waiting = [(0, np.arange(len(x)))]
        while waiting:
            node, rows = waiting.pop()
            away = distances(x[rows], self.points[node])
            branch = away.argmin(1)
            yield node, rows, away, branch
            waiting += [(child, rows[branch == b]) for b, child in enumerate(self.children[node]) if child > 0 and (branch == b).any()]

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(x), np.int64)
        for node, rows, _, branch in self.visits(x):
            leaf[rows] = -1 - np.array(self.children[node])[branch]
        return leaf

    def measure(self, x: np.ndarray) -> None:
        """Widen the ranges so that they hold these rows."""
        length = np.sqrt((x * x).sum(1))
        for node, rows, away, branch in self.visits(x):
            for b in np.unique(branch):
                here, k = branch == b, away.shape[1]
                self.widen(node, b, away[here].min(0), away[here].max(0), length[rows[here]].min(), length[rows[here]].max(), k)

    def widen(self, node: int, branch: int, near: np.ndarray, far: np.ndarray, short: float, long: float, k: int) -> None:
        self.near[node, :k, branch] = np.minimum(self.near[node, :k, branch], near)
        self.far[node, :k, branch] = np.maximum(self.far[node, :k, branch], far)
        self.short[node, branch] = min(self.short[node, branch], short)
        self.long[node, branch] = max(self.long[node, branch], long)

    def leaves_with(self, x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each anchor and leaf, whether the leaf may hold a row whose inner product is within ``low`` and ``high``."""
        found = np.zeros((len(x), len(self.leaf_sizes)), bool)
        square = (x * x).sum(1)[:, None]
        waiting = [(0, np.arange(len(x)))]
        while waiting:
            node, rows = waiting.pop()
            k = len(self.points[node])
            away = distances(x[rows], self.points[node])[:, :, None]
            filled = np.isfinite(self.short[node, :k])
            short, long = (np.where(filled, ends[node, :k], 0.0) for ends in (self.short, self.long))
            # |a - b|^2 = |a|^2 + |b|^2 - 2ab turns the window of products into a ring of distances.
            outer = square[rows] + long**2 - 2 * low[rows][:, None]
            inner = np.sqrt(np.maximum(square[rows] + short**2 - 2 * high[rows][:, None], 0))[:, None, :]
            ring = np.sqrt(np.maximum(outer, 0))[:, None, :]
            slack = 1e-6 * (1 + away + ring)
            meets = (self.near[node, :k, :k] <= away + ring + slack) & (
                self.far[node, :k, :k] >= np.maximum(away - ring, inner - away) - slack)
            open_ = meets.all(1) & (outer >= -1e-6 * (1 + square[rows])) & filled
            for b, child in enumerate(self.children[node]):
                left = rows[open_[:, b]]
                if child < 0:
                    found[left, -1 - child] = True
                elif len(left):
                    waiting.append((child, left))
        return found


def best_in_windows(anchors: dict, rows: dict, most: int, same_label: bool) -> tuple[np.ndarray, ...]:
    """(anchor, window, row, score) of the ``most`` best rows in each window of each anchor; ties go to the earlier row."""
    parts = [(np.empty(0, np.int64),) * 4]
    step = max(1, SCORES // max(len(rows["v"]), 1))
    for at in range(0, len(anchors["v"]), step):
        a = {name: values[at:at + step] for name, values in anchors.items()}
        score = a["v"] @ rows["v"].T
        fits = (score >= a["low"].min(1)[:, None]) & (score <= a["high"].max(1)[:, None])
        fits &= (a["label"][:, None] == rows["label"]) == same_label
        fits &= a["row"][:, None] != rows["row"]
        i, j = np.nonzero(fits)
        s = score[i, j].astype(np.int64)
        order = np.lexsort((j, -s, i))
        i, j, s = i[order], j[order], s[order]
        for w in range(a["low"].shape[1]):
            inside = (s >= a["low"][i, w]) & (s <= a["high"][i, w])
            owner = i[inside]
            first = np.arange(len(owner)) - np.searchsorted(owner, owner) < most
            parts.append((owner[first] + at, np.full(first.sum(), w), j[inside][first], s[inside][first]))
    return tuple(np.concatenate(column) for column in zip(*parts))


@dataclass(frozen=True)
class WholeVectors:
    """How vectors become whole numbers, and the number types that hold and sum them exactly."""

    size: int
    scale: int
    largest: float

    @property
    def stored(self) -> str:
        return "<i2" if self.largest < 2**15 else "<f8"

    @property
    def summed(self) -> type:
        """Single precision adds whole numbers exactly up to 2^24, double precision up to 2^53."""
        return np.float32 if self.size * self.largest**2 < 2**24 else np.float64

    def of(self, lists: pa.Array) -> np.ndarray:
        x = np.zeros((len(lists), self.size))
        x[np.arange(self.size) < np.diff(lists.offsets.to_numpy())[:, None]] = lists.flatten().to_numpy()
        return np.floor(self.scale * x)

    def read(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), self.stored).reshape(len(column), self.size).astype(self.summed)

    def anchors(self, table: pa.RecordBatch | pa.Table) -> dict:
        bounds = lambda c: np.array(table.column(c).to_pylist(), np.float64).reshape(table.num_rows, -1)
        return {"v": self.read(table.column("v")), "label": table.column("label").to_numpy(), "row": table.column("row").to_numpy(),
                "low": bounds("low"), "high": bounds("high")}


class VectorSearch:
    """Exact search among whole-numbered vectors, spread over the leaves of a tree."""

    def __init__(self, vectors: DataFrame, scale: int):
        """``vectors`` has vec_id, label and x (array<double>); components are multiplied by ``scale`` and rounded down."""
        n, size, largest = vectors.agg(F.count("*"), F.max(F.size("x")), F.max(F.array_max(F.transform("x", F.abs)))).first()
        self.form = WholeVectors(size or 0, scale, (largest or 0.0) * scale + 1)
        sample = vectors.orderBy(F.xxhash64("vec_id", "x"), "vec_id").select(F.col("label").cast("long"), "x").limit(SAMPLE).toArrow().combine_chunks()
        known = self.form.of(sample.column("x").combine_chunks()) if sample.num_rows else np.zeros((0, self.form.size))
        self.sample = {"v": known.astype(self.form.summed), "label": sample.column("label").to_numpy(), "row": np.full(len(known), -1)}
        self.tree = tree = SplitTree(known, n, LEAF_ROWS) if n else None
        self.blocks = np.array([-(-int(s) // LEAF_ROWS) or 1 for s in tree.leaf_sizes]) if n else np.ones(1, int)
        self.rows = self._place(vectors)
        if n:
            self._measure()

    def _place(self, vectors: DataFrame) -> DataFrame:
        tree, blocks, form = self.tree, self.blocks, self.form

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = form.of(batch.column("x"))
                leaf = tree.leaf_of(x)
                block = batch.column("row").to_numpy() % blocks[leaf]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "vec_id", "label")), pa.array(leaf), pa.array(block), pa.array(
                    [v.tobytes() for v in x.astype(form.stored)], pa.binary())], ["row", "vec_id", "label", "leaf", "block", "v"])

        return stage(vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), F.col("label").cast("long"), "x").mapInArrow(
            run, "row long, vec_id long, label long, leaf long, block long, v binary"), "placed-vectors")

    def _measure(self) -> None:
        tree, form = self.tree, self.form

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tree.measure(form.read(batch.column(0)).astype(np.float64))
            for node, branch in np.argwhere(np.isfinite(tree.short)).tolist():
                k = len(tree.points[node])
                yield pa.RecordBatch.from_pylist([{
                    "node": node, "branch": branch, "point": p, "near": tree.near[node, p, branch], "far": tree.far[node, p, branch],
                    "short": tree.short[node, branch], "long": tree.long[node, branch]} for p in range(k)])

        ranges = self.rows.select("v").mapInArrow(run, "node long, branch long, point long, near double, far double, short double, long double")
        ends = ranges.groupBy("node", "branch", "point").agg(F.min("near"), F.max("far"), F.min("short"), F.max("long"))
        for node, branch, point, near, far, short, long in ends.collect():  # at most BRANCHES^2 rows a node
            tree.near[node, point, branch], tree.far[node, point, branch] = near, far
            tree.short[node, branch], tree.long[node, branch] = short, long

    def search(self, anchors: DataFrame, most: int, same_label: bool) -> DataFrame:
        """(row, window, rank, vec_id, score): the best rows of the same label, or of others, in each window of scores.

        ``anchors`` has row, label and v of placed rows, and arrays ``low`` and ``high`` with the ends of its windows.
        """
        chunks = -(-anchors.count() // CHUNK) or 1
        tree, sample, blocks, form = self.tree, self.sample, self.blocks, self.form

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                a = form.anchors(batch)
                # The sample may hold the anchor itself, so one more of its rows sets the bound.
                owner, window, _, score = best_in_windows(a, sample, most + 1, same_label)
                key = owner * a["low"].shape[1] + window
                full = np.flatnonzero(np.arange(len(key)) - np.searchsorted(np.sort(key), np.sort(key)) == most)
                order = np.lexsort((-score, key))[full]
                a["low"][owner[order], window[order]] = score[order]
                anchor, leaf = np.nonzero(tree.leaves_with(a["v"].astype(np.float64), a["low"].min(1), a["high"].max(1)))
                anchor, leaf = np.repeat(anchor, blocks[leaf]), np.repeat(leaf, blocks[leaf])
                new = np.r_[True, (np.diff(anchor) != 0) | (np.diff(leaf) != 0)][:len(leaf)]
                block = np.arange(len(leaf)) - np.maximum.accumulate(np.where(new, np.arange(len(leaf)), 0))
                low = pa.array(list(a["low"].astype(np.int64)), pa.list_(pa.int64()))
                sent = pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "label", "v")), low, batch.column("high")], ["row", "label", "v", "low", "high"])
                for at in range(0, len(anchor), 10_000):
                    part = sent.take(pa.array(anchor[at:at + 10_000]))
                    yield pa.RecordBatch.from_arrays([pa.array(leaf[at:at + 10_000]), pa.array(block[at:at + 10_000]), pa.array(
                        part.column("row").to_numpy() % chunks), *part.columns], ["leaf", "block", "chunk", *sent.schema.names])

        def compare(rows: pa.Table, asked: pa.Table) -> pa.Table:
            rows = rows.combine_chunks().sort_by([("vec_id", "ascending"), ("row", "ascending")])
            if not rows.num_rows or not asked.num_rows:
                return pa.table({c: pa.array([], pa.int64()) for c in ("row", "window", "vec_id", "score")})
            held = {"v": form.read(rows.column("v")), "label": rows.column("label").to_numpy(), "row": rows.column("row").to_numpy()}
            owner, window, found, score = best_in_windows(form.anchors(asked), held, most, same_label)
            return pa.table({"row": asked.column("row").to_numpy()[owner], "window": window, "vec_id": rows.column("vec_id").take(pa.array(found)), "score": score})

        key = ["leaf", "block", "chunk"]
        sent = anchors.select("row", "label", "v", "low", "high").mapInArrow(
            send, "leaf long, block long, chunk long, row long, label long, v binary, low array<long>, high array<long>")
        rows = self.rows.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))))
        found = rows.groupBy(*key).cogroup(sent.groupBy(*key)).applyInArrow(compare, "row long, window long, vec_id long, score long")
        best = Window.partitionBy("row", "window").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                        scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``is_anchor`` holds.

    A score is the inner product with the anchor, in whole numbers after each component is multiplied by ``scale`` and rounded down.
    The ``positives`` best other rows of the anchor's label are its positives. For each of them, the ``negatives`` best
    rows of other labels are returned whose scores are ``low`` to ``high`` percent of the positive's. Ties go to the smaller vec_id.

    Rows with a null label, a null vector or a component that is null or not finite take no part. Shorter vectors
    count as if filled with zeros. Labels are whole numbers. Repeated rows are rows of their own.
    Scores are exact below 2^53. An anchor without positives or negatives gives no rows.
    """
    sound = F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = embeddings.withColumn("x", F.col("embedding").cast("array<double>")).where(F.col("label").isNotNull() & F.col("x").isNotNull() & sound)
    search = VectorSearch(usable.select("vec_id", "label", "x"), scale)
    anchors = search.rows.where(is_anchor)
    everything = anchors.select("row", "label", "v", F.array(F.lit(-FAR)).alias("low"), F.array(F.lit(FAR)).alias("high"))
    near = stage(search.search(everything, positives, True).select("row", (F.col("rank") - 1).cast("long").alias("window"), "vec_id", "score"), "positives")

    ends = near.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("scores"))
    score = lambda w: F.try_element_at("scores", F.lit(w).cast("long"))
    from_low = lambda w: F.coalesce(-F.floor(F.lit(-low) * score(w) / 100), F.lit(FAR))
    to_high = lambda w: F.coalesce(F.floor(F.lit(high) * score(w) / 100), F.lit(-FAR))
    windows = ends.select("row", F.array(*map(from_low, range(positives))).alias("low"), F.array(*map(to_high, range(positives))).alias("high"))
    asked = stage(anchors.select("row", "label", "v").join(windows, "row"), "windows")
    far = search.search(asked, negatives, False).select("row", "window", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return far.join(near.withColumnsRenamed({"vec_id": "positive_id", "score": "positive_score"}), ["row", "window"]).join(
        anchors.select("row", F.col("vec_id").alias("anchor_id")), "row").select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score")
