"""Join documents whose sets of word shingles have a high Jaccard similarity, by grouped prefixes.

If two sets are similar enough, the rarest few shingles of each - their prefixes - must share one. So only
documents that meet in a prefix are compared:

1. Documents with equal shingle sets count once. Sets with equal prefixes and sizes form a group.
2. Groups that share a prefix shingle form pairs, if their sizes and what comes before it leave room for enough overlap. They are expanded to their members.
3. An upper bound of the overlap from small histograms drops most pairs; full sets verify the rest.

Clusters of near copies would give as many pairs as the square of their size. Each set is therefore first
compared only with the most typical set at its shingles, and the components found that way are joined.
A second pass compares every remaining pair whose sets are not yet connected, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milkrun.llm.components import connected_components
from milkrun.llm.shingles import shingle_hashes
from milkrun.session import stage

#: Cells of the table that estimates how many documents hold a shingle, and parts in which it is summed.
#: It only puts shingles in order: a larger table saves comparisons, none are lost.
CELLS, PARTS = 2**20, 64
#: Keys of documents up to this number (about 100 MB) are sent to the texts; for more, the texts are shuffled.
MAX_BROADCAST_KEYS = 2_000_000
#: Bins of the histogram that bounds an overlap from above.
BINS = 128


def _bytes(text: pa.Scalar) -> bytes:
    return text.as_buffer().to_pybytes() if text.is_valid else b""


def shingle_frequencies(documents: DataFrame, size: int) -> np.ndarray:
    """In how many documents the shingles of each cell occur, over all documents; ``_cell`` tells a shingle's cell.

    Every task counts into a table of the same size, and the tables are added part by part.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(total, _cell(shingle_hashes(_bytes(text), size)), 1)
        if total.any():
            parts = np.minimum(total, 2**32 - 1).astype("<u4").reshape(PARTS, -1)
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS)), pa.array([p.tobytes() for p in parts], pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = np.zeros(CELLS // PARTS, np.int64), None
        for batch in batches:
            for part, counts in zip(*batch.columns):
                total += np.frombuffer(counts.as_buffer(), "<u4")
        yield pa.RecordBatch.from_arrays([pa.array([part.as_py()], pa.int64()), pa.array([total.tobytes()], pa.binary())], ["part", "counts"])

    tables = documents.select("text").mapInArrow(count, "part long, counts binary").groupBy("part").applyInArrow(add, "part long, counts binary")
    total = np.zeros((PARTS, CELLS // PARTS), np.int64)
    for part, counts in tables.collect():
        total[part] = np.frombuffer(counts, np.int64)
    # Two bytes a cell are enough to tell frequent from rare, with the mean at 4,000 or below.
    return np.minimum(total.ravel() / max(1.0, total.mean() / 4000), 65535).astype(np.uint16)


def _cell(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(CELLS)).astype(np.int64)


def prefix_rows(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """One row per document: set size, ids of its set and prefix group, the prefix and the histogram."""
    frequencies = shingle_frequencies(documents, size)
    often = 2 * frequencies.mean() + 1

    def rare_first(shingles: np.ndarray, most: int) -> tuple[np.ndarray, int]:
        """The ``most`` rarest shingles, and how many percent of them are frequent."""
        n = frequencies[_cell(shingles)]
        order = np.argsort(n, kind="stable")[:most]
        return shingles[order], int(100 * np.mean(n[order] > often))

    def one(doc_id: int | None, text_key: int, data: bytes) -> dict:
        shingles = shingle_hashes(data, size)
        n = len(shingles)
        prefix, common = rare_first(shingles, n - -(-percent * n // 100) + 1) if n else (shingles, 0)
        ids = [int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(x.tobytes(), seed=n % 2**32)))) for x in (shingles, prefix)]
        bins = np.bincount((shingles >> np.uint64(57)).astype(np.int64), minlength=BINS).astype("<i4").tobytes()
        return {"doc_id": doc_id, "text_key": text_key, "n": n, "set_id": ids[0], "group_id": ids[1],
                "common": common, "prefix": prefix.view(np.int64), "bins": bins}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield pa.RecordBatch.from_pylist([one(i.as_py(), k.as_py(), _bytes(t)) for i, k, t in zip(*part.columns)], schema)

    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("n", pa.int64()), ("set_id", pa.int64()),
                        ("group_id", pa.int64()), ("common", pa.int64()), ("prefix", pa.list_(pa.int64())), ("bins", pa.binary())])
    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        run, "doc_id long, text_key long, n long, set_id long, group_id long, common long, prefix array<long>, bins binary")


def _beside_texts(keys: DataFrame) -> DataFrame:
    """Staged keys of documents, marked for broadcast if their number allows it."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def _similar(overlap: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    return 100 * overlap >= percent * (left + right - overlap)


def verified(pairs: DataFrame, sets: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids that reach the similarity. Shingles are computed again for sets in question only."""

    @F.arrow_udf("boolean")
    def may_reach(left: pa.Array, right: pa.Array) -> pa.Array:
        if not len(left):
            return pa.array([], pa.bool_())
        a, b = (np.frombuffer(b"".join(x.to_pylist()), "<i4").reshape(-1, BINS) for x in (left, right))
        return pa.array(_similar(np.minimum(a, b).sum(1), a.sum(1), b.sum(1), percent))

    @F.arrow_udf("boolean")
    def reaches(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right):
            a, b = (np.frombuffer(z.as_buffer(), np.uint64) for z in (x, y))
            out.append(bool(_similar(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b), percent)))
        return pa.array(out, pa.bool_())

    def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for set_id, text in zip(*batch.columns):
                yield pa.RecordBatch.from_arrays([pa.array([set_id.as_py()], pa.int64()), pa.array(
                    [shingle_hashes(_bytes(text), size).tobytes()], pa.binary())], ["set_id", "shingles"])

    bins = sets.select("set_id", "bins")
    open_pairs = stage(
        pairs.join(bins.toDF("a", "left"), "a").join(bins.toDF("b", "right"), "b").where(may_reach("left", "right")).select("a", "b"),
        "pairs")
    asked = open_pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    where = _beside_texts(stage(sets.join(asked, "set_id").select("set_id", "source.*"), "asked"))
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    joined = where.join(texts, where["doc_id"].eqNullSafe(texts["doc_id"]) & (where["text_key"] == texts["text_key"]))
    full = stage(joined.select("set_id", "text").mapInArrow(shingle_sets, "set_id long, shingles binary").dropDuplicates(["set_id"]), "sets")
    return stage(open_pairs.join(full.toDF("a", "left"), "a").join(full.toDF("b", "right"), "b")
                 .where(reaches("left", "right")).select("a", "b"), "linked")


def _may_reach(left: Column, left_at: Column, right: Column, right_at: Column, percent: int) -> Column:
    """Whether two sets can be similar whose first common shingle stands at these places of their order.

    What stands before the first common shingle is not shared. A pair that passes has at least this row.
    """
    most = F.least(left - left_at, right - right_at)
    return 100 * most >= percent * (left + right - most)


def similar_sets(documents: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """(rows, sets): every document with its set, every distinct set with the component it belongs to."""
    rows = stage(prefix_rows(documents, size, percent), "prefixes")
    filled = rows.where("n > 0")
    sets = stage(filled.groupBy("set_id").agg(
        F.first("n").alias("n"), F.first("group_id").alias("group_id"), F.first("common").alias("common"), F.count("*").alias("copies"), F.first("bins").alias("bins"),
        F.min("doc_id").alias("first_doc"), F.min(F.struct("doc_id", "text_key")).alias("source")), "distinct-sets")
    groups = sets.groupBy("group_id").agg(F.first("n").alias("n"), F.first("common").alias("common"), F.sum("copies").alias("copies"), F.min("set_id").alias("lead"))

    prefixes = filled.groupBy("group_id").agg(F.first("prefix").alias("prefix"))
    at_shingle = Window.partitionBy("shingle")
    met = prefixes.select("group_id", F.posexplode("prefix").alias("at", "shingle")).withColumn("groups", F.count("*").over(at_shingle))
    shared = stage(met.where("groups > 1").select("shingle", "at", "group_id").join(groups, "group_id"), "shared-shingles")

    # Each set against the most typical one at its shingles, and against the first of its own group. The text that
    # others were made from has the fewest shingles of its own, so near copies are more like it than like each other.
    most = F.max(F.struct("common", "copies", "lead", "n", "at")).over(at_shingle)
    to_most = shared.withColumn("most", most).where(_may_reach(F.col("n"), F.col("at"), F.col("most.n"), F.col("most.at"), percent)).select(
        "group_id", F.col("most.lead").alias("b")).union(groups.select("group_id", "lead")).distinct()
    first_pairs = sets.select("group_id", F.col("set_id").alias("a")).join(to_most, "group_id").where("a <> b")
    stars = connected_components(verified(first_pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                                          sets, documents, size, percent))

    # Every pair that meets in a prefix and is not connected yet.
    member = stage(sets.select("set_id", "group_id").join(stars.toDF("set_id", "component"), "set_id", "left").select(
        "set_id", "group_id", F.coalesce("component", "set_id").alias("component")), "members")
    spans = member.groupBy("group_id").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    sides = shared.select("shingle", "at", "group_id", "n").join(spans, "group_id")
    left, right = (sides.select("shingle", *[F.col(c).alias(f"{c}_{s}") for c in ("group_id", "at", "n", "low", "high")]) for s in "ab")
    apart = F.least("low_a", "low_b") < F.greatest("high_a", "high_b")
    group_pairs = left.join(right, "shingle").where(
        (F.col("group_id_a") < F.col("group_id_b")) & _may_reach(F.col("n_a"), F.col("at_a"), F.col("n_b"), F.col("at_b"), percent) & apart).select(
        "group_id_a", "group_id_b").distinct().union(spans.where("low < high").select("group_id", "group_id"))
    a, b = (member.toDF(s, f"group_id_{s}", f"component_{s}") for s in "ab")
    rest = group_pairs.join(a, "group_id_a").join(b, "group_id_b").where("component_a <> component_b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = verified(rest, sets, documents, size, percent).union(stars)
    joined = connected_components(links)
    named = sets.join(joined.toDF("set_id", "component"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    return rows, stage(named.select("set_id", "component", "first_doc", "source"), "components")


def similar_documents(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles (distinct shingles of ``size`` words) and component_id.

    Two documents are linked when their sets' intersection is at least ``percent`` of the union.
    component_id is the smallest doc_id that links reach. Documents without words, null texts included,
    are linked with nothing. Repeated rows stay; a null doc_id never names a component.
    """
    rows, sets = similar_sets(documents, size, percent)
    smallest = sets.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    names = sets.select("set_id", "component").join(smallest, "component").select("set_id", "component_id")
    empty = rows.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return rows.where("n > 0").select("doc_id", "n", "set_id").join(names, "set_id").select(
        "doc_id", F.col("n").alias("n_shingles"), "component_id").union(empty)


def keep_one_of_each(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each component the one with the smallest doc_id stays, with all columns.

    Documents without words stay.
    """
    rows, sets = similar_sets(documents, size, percent)
    chosen = sets.groupBy("component").agg(F.min_by("source", F.struct(F.col("first_doc").isNull(), "first_doc", "source")).alias("s"))
    # Plain keys instead of null-safe ones; no table holds the least number as an id.
    number = F.coalesce("doc_id", F.lit(-(2**63))).alias("id")
    kept = chosen.select("s.*").union(rows.where("n = 0").select("doc_id", "text_key").distinct()).select(number, F.col("text_key").alias("key"))
    held = rows.groupBy(number, F.col("text_key").alias("key")).agg(F.count("*").alias("copies"))
    marked = stage(held.join(kept.withColumn("stays", F.lit(True)), ["id", "key"], "left").where("stays is null or copies > 1"), "marked-documents")
    keyed = documents.select(F.struct("*").alias("row"), number, F.xxhash64("text").alias("key"))
    single = keyed.join(_beside_texts(marked.select("id", "key")), ["id", "key"], "left_anti")
    # Only rows that repeat are brought together.
    repeated = keyed.join(_beside_texts(marked.where("stays").select("id", "key")), ["id", "key"], "left_semi").dropDuplicates(["id", "key"])
    return single.union(repeated).select("row.*")


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies in the ``documents`` table: shingles of four words, similarity 0.85."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), size=4, percent=85)
