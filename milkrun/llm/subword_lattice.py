"""Language-model scores from a subword lattice: the probability of a text over all its segmentations.

An existing vocabulary of pieces comes with scores. They give first weights, which the training documents
then refit: each word adds its expected number of uses of every piece. A word's probability is the sum over
all ways to cut it into pieces, found by a forward recursion in log space; a text's is the product over its
words and one end mark.

Words are scored once each, in a table of all distinct words. Frequent words are then looked up where the
texts are read; only rare ones are joined.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milkrun.llm.tokenizer_files import tokenizer_file
from milkrun.session import stage

#: Words that every task knows, the most frequent first. Others are joined, with the same result.
FREQUENT_WORDS = 100_000
#: Words scored together.
BATCH_WORDS = 50_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Lattice:
    """Pieces as byte strings with natural-log weights; the blank before a word belongs to the word."""

    def __init__(self, pieces: list[bytes], weights: np.ndarray):
        self.pieces, self.weights = pieces, np.append(weights, -np.inf)  # the last stands for "no piece"
        by_length: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            by_length.setdefault(len(piece), []).append(i)
        self.tables = {}
        for length, ids in by_length.items():
            hashes = np.zeros(len(ids), np.uint64)
            for column in np.frombuffer(b"".join(pieces[i] for i in ids), np.uint8).reshape(-1, length).T:
                hashes = (hashes + column + np.uint64(1)) * _FACTOR
            order = np.argsort(hashes)
            self.tables[length] = hashes[order], np.array(ids)[order]

    def _found(self, words: np.ndarray) -> dict[int, np.ndarray]:
        """Per piece length, the piece at each position of equally long words (one row each)."""
        hashes, out = np.zeros(words.shape, np.uint64), {}
        for length in range(1, min(max(self.tables), words.shape[1]) + 1):
            hashes = (hashes[:, :words.shape[1] - length + 1] + words[:, length - 1:] + np.uint64(1)) * _FACTOR
            if length in self.tables:
                known, ids = self.tables[length]
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                out[length] = np.where(known[at] == hashes, ids[at], len(self.pieces))
        return out

    def _sums(self, found: dict[int, np.ndarray], size: int, rows: int, backward: bool = False) -> np.ndarray:
        """Log sums over all segmentations of what lies before (or behind) each position."""
        total = np.full((size + 1, rows), -np.inf)
        total[size if backward else 0] = 0
        for at in range(size - 1, -1, -1) if backward else range(1, size + 1):
            for length, ids in found.items():
                if backward and at + length <= size:
                    total[at] = np.logaddexp(total[at], total[at + length] + self.weights[ids[:, at]])
                elif not backward and length <= at:
                    total[at] = np.logaddexp(total[at], total[at - length] + self.weights[ids[:, at - length]])
        return total

    def _by_length(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        sizes = np.array([len(w) for w in words])
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            for some in np.array_split(rows, -(-len(rows) * int(size) // 500_000)):
                cut = np.frombuffer(b"".join(b" " + words[i] for i in some), np.uint8).reshape(len(some), -1)
                yield some, cut.astype(np.uint64)

    def log_probability(self, words: list[bytes]) -> np.ndarray:
        out = np.zeros(len(words))
        for rows, letters in self._by_length(words):
            out[rows] = self._sums(self._found(letters), letters.shape[1], len(rows))[-1]
        return out

    def expected_uses(self, words: list[bytes], times: np.ndarray) -> np.ndarray:
        """How often each piece is used, on average over the segmentations by their probability."""
        uses = np.zeros(len(self.pieces) + 1)
        for rows, letters in self._by_length(words):
            size, found = letters.shape[1], self._found(letters)
            before, behind = (self._sums(found, size, len(rows), b) for b in (False, True))
            for length, ids in found.items():
                share = before[:size - length + 1].T + self.weights[ids] + behind[length:].T - before[-1][:, None]
                uses += np.bincount(ids.ravel(), (np.exp(share) * times[rows][:, None]).ravel(), len(uses))
        return uses[:-1]


@lru_cache(maxsize=2)
def read_lattice(model_path: str) -> Lattice:
    """Pieces of a sentencepiece model that start or lie in a word, and every single byte.

    The stored scores of a merge vocabulary are negative ranks; a piece of rank r weighs 1 / (r + 10).
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    weight = {bytes([b]): 1 / (model.get_piece_size() + 10) for b in range(256)}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace("▁", " ")
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or " " in piece[1:]):
            weight[piece.encode()] = 1 / (10 - model.get_score(i))
    values = np.array(list(weight.values()))
    return Lattice(list(weight), np.log(values / values.sum()))


def _words(text: pa.Scalar) -> list[bytes]:
    return text.as_buffer().to_pybytes().lower().split() if text.is_valid else []


def count_words(documents: DataFrame, held_out: Column) -> DataFrame:
    """(word, n): every distinct word of all documents and how often the training documents hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for out, text in zip(*batch.columns):
                if out.as_py():
                    found.update(dict.fromkeys(_words(text), 0))
                else:
                    found.update(_words(text))
            if len(found) > 500_000:
                yield rows()
                found.clear()
        yield rows()

    return documents.select(held_out, "text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def refit(words: DataFrame, model_path: str, n_ends: int) -> tuple[np.ndarray, float]:
    """Natural-log weights of all pieces and of the end mark after one pass over the training words."""

    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, total = read_lattice(model_path), 0
        for batch in batches:
            total = total + lattice.expected_uses(batch.column(0).to_pylist(), batch.column(1).to_numpy())
        if not np.isscalar(total):
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "uses"])

    found = words.where("n > 0").mapInArrow(uses, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    total = np.ones(len(read_lattice(model_path).pieces))  # one more for each, so that none is impossible
    total[found.column("piece").to_numpy()] += found.column("uses").to_numpy()
    everything = total.sum() + n_ends + 1
    return np.log(total / everything), math.log((n_ends + 1) / everything)


def lattice_scores(documents: DataFrame, held_out: Column, model_path: str) -> DataFrame:
    """One row per document with its log10 probability and that of a smoothed word count model.

    Documents for which ``held_out`` is true are scored but teach nothing. A null text has only its end
    mark. Repeated rows stay; columns besides doc_id and text are ignored.
    """
    source = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    words = stage(count_words(source, F.col("held_out")), "word-counts")
    n_ends = source.where(~F.col("held_out")).count()
    seen = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    n_tokens, n_distinct = seen[0] + n_ends, seen[1] + (n_ends > 0)
    divisor = math.log10(n_tokens + n_distinct + 1)
    weights, end = refit(words, model_path, n_ends)
    end_base, end_score = math.log10(n_ends + 1) - divisor, end / math.log(10)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(read_lattice(model_path).pieces, weights)
        for batch in batches:
            word = batch.column(0).to_pylist()
            keys = np.array([xxhash.xxh3_64_intdigest(w) for w in word], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys), batch.column(1), pa.array(
                lattice.log_probability(word) / math.log(10))], ["word", "key", "n", "score"])

    scored = stage(words.mapInArrow(score, "word binary, key long, n long, score double"), "word-scores")
    top = scored.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).select("word", "n", "score").toArrow()
    number = {word: i for i, word in enumerate(top.column("word").to_pylist())}
    counts, scores = top.column("n").to_numpy(), top.column("score").to_numpy()
    bases = np.log10(counts + 1.0) - divisor

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, out, text in zip(*batch.columns):
                word = _words(text)
                at = list(map(number.get, word))
                known = np.array([i for i in at if i is not None], np.int64)
                rare = Counter(w for w, i in zip(word, at) if i is None)
                rows.append((doc_id.as_py(), out.as_py(), len(word) + 1, int((counts[known] > 0).sum()) + (n_ends > 0),
                             float(bases[known].sum()) + end_base, float(scores[known].sum()) + end_score,
                             np.array([xxhash.xxh3_64_intdigest(w) for w in rare], np.uint64).view(np.int64), list(rare.values())))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                        ("base_score", pa.float64()), ("score", pa.float64()), ("keys", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])
    read_rows = source.mapInArrow(read, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
                                        "score double, keys array<long>, times array<long>")
    rows = stage(read_rows.withColumn("row", F.monotonically_increasing_id()), "read-texts")
    rare = rows.select("row", F.inline(F.arrays_zip("keys", "times"))).toDF("row", "key", "times")
    sums = rare.join(scored.select("key", "n", F.col("score").alias("word_score")), "key").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * (F.log10(F.col("n") + 1.0) - divisor)).alias("more_base"),
        F.sum(F.col("times") * F.col("word_score")).alias("more_score"))
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return rows.join(sums, "row", "left").select(
        "doc_id", "held_out", "n_tokens", plus("n_known", "more_known"), F.lit(n_tokens).cast("long").alias("train_tokens"),
        plus("base_score", "more_base"), plus("score", "more_score"))


def lattice_scores_job(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Scores of the ``documents`` table; a seventh of the documents, chosen by a checksum of the id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return lattice_scores(spark.read.parquet(f"{folder}/documents.parquet"), held_out,
                          model_path or tokenizer_file("piece_bpe_32k.model"))
