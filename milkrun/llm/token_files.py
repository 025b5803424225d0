"""Token-id files with keyed access: raw ids in blocks, each with a minimal perfect hash of its documents.

A file set is a Parquet folder with one row per block. Blocks follow each other in ascending document id
and hold the ids of whole documents as raw little-endian integers. A block's index maps each document id
to its place in constant time; a stored fingerprint tells ids that the block does not hold. Parquet gives
atomic commits on any file system that Spark can write to, so a lost executor leaves no partial file.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milkrun.llm.chunks import LETTERS, ChunkEncoder
from milkrun.llm.tokenizer_files import tokenizer_file
from milkrun.session import scratch_folder, stage

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Ids that a block holds at least, but for the last of a task. A longer document is a block of its own.
BLOCK_IDS = 4_000_000

_WORD = re.compile(f" ?[{LETTERS}]+")
#: Byte-level vocabularies write bytes that are no visible Latin-1 characters as characters from 256 on.
_BYTE_NAMES = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}

BLOCK_SCHEMA = """part int, block int, low long, high long, n_ids long, width int,
    doc_ids array<long>, ends array<long>, levels array<binary>, first_rows array<int>, prints array<long>, payload binary"""


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Scatter 64-bit keys; different keys stay different."""
    x = keys.astype(np.int64).view(np.uint64) ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


class PerfectHash:
    """Numbers n different keys from 0 to n - 1 in about three bits a key.

    Each level is a bit table in which the keys that met no other key set their bit; the others go on to
    the next level. A key's number is the count of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = [np.concatenate([[0], np.cumsum(bits)]) for bits in levels]
        self.base = np.cumsum([0] + [int(b[-1]) for b in self.before])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = -(-2 * len(keys) // 8) * 8
            at = _mix(keys, len(levels) + 1) % np.uint64(size)
            met = np.bincount(at.astype(np.int64), minlength=size)
            levels.append(met == 1)
            keys = keys[met[at.astype(np.int64)] > 1]
        return cls(levels)

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for some of the keys that were not built in, any number for the others."""
        out = np.full(len(keys), -1, np.int64)
        open_rows = np.arange(len(keys))
        for i, bits in enumerate(self.levels):
            at = (_mix(keys[open_rows], i + 1) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[at]
            out[open_rows[hit]] = self.base[i] + self.before[i][at[hit]]
            open_rows = open_rows[~hit]
        return out


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, 0) >> np.uint64(32)).astype(np.int64)


def build_block(part: int, block: int, doc_ids: list[int | None], payloads: list[bytes], width: int) -> dict:
    """One row of a file set. Documents come in ascending id, those without an id first."""
    keyed = np.array([d for d in doc_ids if d is not None], np.int64)
    keys, first = np.unique(keyed, return_index=True)
    index = PerfectHash.build(keys)
    slot = index.number(keys)
    first_rows, prints = np.empty(len(keys), np.int64), np.empty(len(keys), np.int64)
    first_rows[slot] = first + len(doc_ids) - len(keyed)
    prints[slot] = fingerprints(keys)
    ends = np.cumsum([len(p) // width for p in payloads])
    return {
        "part": part, "block": block, "n_ids": int(ends[-1]), "width": width,
        "low": int(keys[0]) if len(keys) else None, "high": int(keys[-1]) if len(keys) else None,
        "doc_ids": doc_ids, "ends": ends, "levels": [np.packbits(bits).tobytes() for bits in index.levels],
        "first_rows": first_rows, "prints": prints, "payload": b"".join(payloads),
    }


class TokenBlock:
    """Reads documents of one block by id."""

    def __init__(self, row: dict):
        self.doc_ids, self.ends = row["doc_ids"], [0, *row["ends"]]
        self.index = PerfectHash([np.unpackbits(np.frombuffer(b, np.uint8)).astype(bool) for b in row["levels"]])
        self.first_rows, self.prints = np.array(row["first_rows"], np.int64), np.array(row["prints"], np.int64)
        self.ids = np.frombuffer(row["payload"], f"<u{row['width']}")

    def find(self, doc_ids: np.ndarray) -> np.ndarray:
        """The first row of each document id, -1 where the block lacks it."""
        if not len(self.prints):
            return np.full(len(doc_ids), -1, np.int64)
        slot = self.index.number(doc_ids)
        return np.where((slot >= 0) & (self.prints[slot] == fingerprints(doc_ids)), self.first_rows[slot], -1)

    def row_ids(self, row: int) -> np.ndarray:
        return self.ids[self.ends[row]:self.ends[row + 1]]


def encode_chunks(tokenizer: Tokenizer, chunks: list[str]) -> Iterator[list[int]]:
    """The ids of each chunk. Plain words are one piece and go straight to the tokenizer's model.

    They don't where the tokenizer changes texts first or looks for added entries in them.
    """
    plain = tokenizer.normalizer is None and all(t.special for t in tokenizer.get_added_tokens_decoder().values())
    is_word = [plain and _WORD.fullmatch(chunk) is not None for chunk in chunks]
    others = iter(tokenizer.encode_batch_fast([c for c, word in zip(chunks, is_word) if not word], add_special_tokens=False))
    merge = tokenizer.model.tokenize
    for chunk, word in zip(chunks, is_word):
        if word:
            yield [token.id for token in merge(chunk.encode().decode("latin-1").translate(_BYTE_NAMES))]
        else:
            yield next(others).ids


@lru_cache(maxsize=2)
def _encoder(path: str, width: int) -> ChunkEncoder:
    """Kept by a Python worker for all its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return ChunkEncoder(lambda chunks: encode_chunks(tokenizer, chunks), np.dtype(f"<u{width}").type)


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0,
                      id_width: int = 2, block_ids: int = BLOCK_IDS) -> None:
    """Encode ``text`` with a byte-level BPE tokenizer file and write a file set to the new ``folder``.

    ``end_id`` follows the ids of each document. ``id_width`` is the bytes of an id, 2 for vocabularies up
    to 65,536 entries. Null texts count as empty. Rows that share an id stay separate and lie together.
    """
    end = np.array([end_id], f"<u{id_width}").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, written = _encoder(tokenizer_path, id_width), 0
        doc_ids, payloads, size, part = [], [], 0, 0

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([build_block(part, written, doc_ids, payloads, id_width)], schema)

        for batch in batches:
            part = batch.column(2)[0].as_py() if batch.num_rows else part
            for doc_id, payload in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                doc_ids.append(doc_id)
                payloads.append(payload + end)
                size += len(payloads[-1]) // id_width
                if size >= block_ids:
                    yield flush()
                    doc_ids, payloads, size, written = [], [], 0, written + 1
        if doc_ids:
            yield flush()

    schema = pa.schema([
        ("part", pa.int32()), ("block", pa.int32()), ("low", pa.int64()), ("high", pa.int64()), ("n_ids", pa.int64()),
        ("width", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
        ("levels", pa.list_(pa.binary())), ("first_rows", pa.list_(pa.int32())), ("prints", pa.list_(pa.int64())),
        ("payload", pa.binary()),
    ])
    order = ["doc_id", F.xxhash64("text")]  # a second key deals out the rows of an id that repeats very often
    ranged = documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = ranged.withColumn("part", F.spark_partition_id())
    numbered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a file set: doc_id, start (ids of all documents before it) and its ids as raw uint32.

    Each document is fetched through its block's index; an index that misses one raises an error.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block, doc_ids = TokenBlock(row), row["doc_ids"]
                keyed = np.array([d for d in doc_ids if d is not None], np.int64)
                unkeyed = len(doc_ids) - len(keyed)
                first = np.concatenate([np.arange(unkeyed), block.find(keyed)])
                again = np.arange(len(doc_ids)) - first
                if (first < 0).any() or any(doc_ids[f] != d for f, d in zip(first, doc_ids)):
                    raise ValueError(f"the index of block {row['part']}/{row['block']} is damaged")
                rows = first + again
                for at in range(0, len(rows), 2000):
                    some = rows[at:at + 2000]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([row["part"]] * len(some), pa.int32()), pa.array([row["block"]] * len(some), pa.int32()),
                        pa.array([doc_ids[r] for r in some], pa.int64()), pa.array([block.ends[r] for r in some], pa.int64()),
                        pa.array([block.row_ids(r).astype("<u4").tobytes() for r in some], pa.binary()),
                    ], ["part", "block", "doc_id", "offset", "ids"])

    blocks = spark.read.parquet(folder)
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)  # one row per block
    # Staged, so that Spark knows how small this list is and joins it without shuffling the ids of all documents.
    starts = stage(blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("block_start")), "block-starts")
    found = blocks.mapInArrow(documents, "part int, block int, doc_id long, offset long, ids binary")
    return found.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("offset")).alias("start"), "ids")


def look_up(spark: SparkSession, folder: str, doc_ids: list[int]) -> DataFrame:
    """The ids (``array<long>``) of a few named documents; only blocks whose range covers one of them are read."""
    wanted = np.array(sorted(set(doc_ids)), np.int64)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block, out = TokenBlock(row), []
                for doc_id, at in zip(wanted.tolist(), block.find(wanted).tolist()):
                    while 0 <= at < len(block.doc_ids) and block.doc_ids[at] == doc_id:
                        out.append({"doc_id": doc_id, "ids": block.row_ids(at).tolist()})
                        at += 1
                yield pa.RecordBatch.from_pylist(out, pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int64()))]))

    covers = F.lit(False)
    for doc_id in wanted.tolist():
        covers |= F.lit(doc_id).between(F.col("low"), F.col("high"))
    return spark.read.parquet(folder).where(covers).mapInArrow(fetch, "doc_id long, ids array<long>")


def token_file_digests_job(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the ``documents`` table as token files, read them back and return position, size and checksum of each."""
    files = scratch_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), files,
                      tokenizer_path or tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, files).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
