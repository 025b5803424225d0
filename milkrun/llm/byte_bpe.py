"""Byte-level BPE over a file of ranks: exact merges found by longest matches and backtracking.

Bytes are mapped to Latin-1 characters, so that the trie of an Aho-Corasick automaton over the vocabulary
gives the longest match at a position. From the left, the longest entry is tried first. It is kept if it may stand
beside the entry before it: merging the bytes of both must give back those two entries. A sequence in
which all neighbours fit is the only result that merging in rank order can give, so a position that
turned out to have no continuation is never tried again and the work stays linear in the piece.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milkrun.llm.chunks import ChunkEncoder, list_array
from milkrun.llm.tokenizer_files import tokenizer_file

#: Splits a text into pieces that are merged separately; published with the rank files.
PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Chunks in each of the two generations that are remembered within a batch.
REMEMBERED_CHUNKS = 250_000


def merge_in_rank_order(piece: str, ranks: dict[str, int]) -> list[int]:
    """Merge the neighbours of lowest rank, leftmost first, until none can merge."""
    parts = list(piece)
    while len(parts) > 1:
        best = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], len(ranks) * 2))
        if parts[best] + parts[best + 1] not in ranks:
            break
        parts[best:best + 2] = [parts[best] + parts[best + 1]]
    return [ranks[p] for p in parts]


class ByteBpe:
    """Encodes and decodes with one vocabulary of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PIECE_PATTERN):
        self.ranks = {entry.decode("latin-1"): rank for entry, rank in ranks.items()}
        self.entries = np.full(max(ranks.values()) + 1, None, object)
        self.entries[list(ranks.values())] = list(ranks)
        self.pieces = regex.compile(pattern)
        self.text = {rank: entry for entry, rank in self.ranks.items()}
        #: Entries that merging can give; a search from the left may only use these.
        reached = {e: r for e, r in self.ranks.items() if merge_in_rank_order(e, self.ranks) == [r]}
        self.reach = max(map(len, self.ranks))
        self.found = ahocorasick.Automaton()
        #: The longest entry that begins a string, for every string that begins an entry.
        self.longest: dict[str, int] = {}
        #: The next shorter entry that begins an entry.
        self.shorter: dict[int, int | None] = {}
        for entry in sorted(reached):
            self.found.add_word(entry, reached[entry])
            best = None
            for size in range(1, len(entry) + 1):
                if size == len(entry):
                    self.shorter[reached[entry]] = best
                best = reached.get(entry[:size], best)
                self.longest[entry[:size]] = best
        #: The two entries that each entry is merged from last, and the entry that two such halves give.
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank in sorted(reached.values()):
            left = self.shorter[rank]
            while left is not None:
                right = reached.get(self.text[rank][len(self.text[left]):])
                if right is not None and left < rank and right < rank and self._fits(left, right):
                    self.halves[rank], self.merged[left, right] = (left, right), rank
                    break
                left = self.shorter[left]
        self.fits = lru_cache(maxsize=100_000)(self._fits)

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two entries gives back the two.

        It does unless, at some time during the merges, the parts on both sides of their border merge before
        those parts grow. The merges are taken back one by one, the latest first, to look at each such time.
        """
        merged, halves = self.merged.get, self.halves.get
        limit = len(self.entries)
        while True:
            across = merged((left, right))
            if across is not None and across < limit:
                return False
            a, b = halves(left), halves(right)
            if a and (left > right or not b):
                limit, left = left, a[1]
            elif b:
                limit, right = right + 1, b[0]  # of equal ranks, the one further left merges first
            else:
                return True

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece, given as Latin-1 characters."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        path_length, longest, shorter, fits, reach, text = (
            self.found.longest_prefix, self.longest, self.shorter, self.fits, self.reach, self.text)
        match = lambda at: longest[(part := piece[at:at + reach])[:path_length(part)]]
        dead = bytearray(len(piece) + 1)
        path: list[int] = []
        at, rank = 0, match(0)
        while at < len(piece):
            while rank is not None and (dead[at + len(text[rank])] or path and not fits(path[-1], rank)):
                rank = shorter[rank]
            if rank is not None:
                path.append(rank)
                at += len(text[rank])
                if at < len(piece):
                    rank = match(at)
            else:
                dead[at] = 1
                rank = path.pop()
                at -= len(text[rank])
                rank = shorter[rank]
        return path

    def encode_chunks(self, chunks: list[str]) -> Iterator[list[int]]:
        for chunk in chunks:
            if chunk.isascii() and chunk.removeprefix(" ").isalpha():  # one piece, without a search
                yield self.encode_piece(chunk)
                continue
            ids: list[int] = []
            for piece in self.pieces.findall(chunk):
                ids += self.encode_piece(piece if piece.isascii() else piece.encode("utf-8").decode("latin-1"))
            yield ids

    def decode(self, ids: np.ndarray | list[int]) -> bytes:
        return b"".join(self.entries[ids].tolist()) if len(ids) else b""


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: on each line a base64 entry and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(entry): int(rank) for entry, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _codec(path: str, pattern: str) -> ByteBpe:
    """Kept by a Python worker for all its tasks."""
    return ByteBpe(read_ranks(path), pattern)


def _payloads(bpe: ByteBpe, texts: pa.Array) -> list[bytes]:
    """The ids of each text. Chunks are remembered for one batch only, so an idle worker holds little memory."""
    payloads = list(ChunkEncoder(bpe.encode_chunks, remember=REMEMBERED_CHUNKS).encode(texts))
    pa.default_memory_pool().release_unused()
    return payloads


def encode(text: Column | str, ranks_path: str, pattern: str = PIECE_PATTERN) -> Column:
    """``array<int>`` with the ids of a text. A null or empty text gives an empty array."""

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        return list_array(_payloads(_codec(ranks_path, pattern), texts))

    return run(text)


def decode(ids: Column | str, ranks_path: str, pattern: str = PIECE_PATTERN) -> Column:
    """The bytes that ids stand for. A null or empty array gives empty bytes."""

    @F.arrow_udf("binary")
    def run(lists: pa.Array) -> pa.Array:
        bpe = _codec(ranks_path, pattern)
        return pa.array([bpe.decode(x.values.to_numpy() if x.is_valid else []) for x in lists], pa.binary())

    return run(ids)


def encode_and_decode(text: Column | str, ranks_path: str, pattern: str = PIECE_PATTERN) -> Column:
    """A struct of the ids of a text and the bytes they stand for, from one encoding. Null and empty texts give empty ones."""

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def run(texts: pa.Array) -> pa.Array:
        bpe = _codec(ranks_path, pattern)
        payloads = _payloads(bpe, texts)
        decoded = pa.array([bpe.decode(np.frombuffer(p, np.int32)) for p in payloads], pa.binary())
        return pa.StructArray.from_arrays([list_array(payloads), decoded], ["ids", "decoded"])

    return run(text)


def token_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every document; one row each with the number of ids and digests of both results.

    Null texts count as empty; repeated rows stay repeated; columns besides doc_id and text are ignored.
    """
    return documents.select("doc_id", encode_and_decode("text", ranks_path).alias("r")).select(
        "doc_id",
        F.size("r.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("r.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("r.decoded", 256).alias("decoded_sha256"),
    )


def token_digests_job(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token digests of the ``documents`` table. ``ranks_path`` defaults to the rank file in ``TOKENIZER_DIR``."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"),
                         ranks_path or tokenizer_file("byte_bpe_50k.tiktoken"))
