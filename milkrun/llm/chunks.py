"""Split texts at word starts, where byte-level BPE never merges, and encode each distinct chunk once.

The usual split pattern of byte-level tokenizers starts a new piece wherever white space follows a
character that is not white space. Encoding the chunks between such places one by one therefore gives
the ids of the whole text, and most chunks are words that a worker has met before.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The characters of Unicode's White_Space property.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
#: A line break and a word of Latin letters, between which the split pattern cuts.
_BREAK_AND_WORD = re.compile(f"\n[{LETTERS}]+")

#: Bytes of text whose chunks are looked up together.
GROUP_BYTES = 8_000_000


def split_chunks(text: str) -> list[str]:
    """Cut ``text`` before each run of white space; the chunks joined give the text again."""
    return _CHUNK.findall(text)


def cut_texts(texts: pa.Array, marks: bool = False) -> pa.ListArray:
    """The chunks of each text, as ``split_chunks`` gives them, after an empty one where white space comes first.

    With ``marks``, punctuation behind Latin letters, which the split pattern cuts off, begins a chunk of its own.
    """
    texts = texts.fill_null("")
    if pc.any(pc.match_substring(texts, "\0")).as_py():
        return pa.array([split_chunks(text) for text in texts.to_pylist()], pa.list_(texts.type))
    if marks:
        texts = pc.replace_substring_regex(texts, f"([{LETTERS}])([.,;:!?])", "\\1\0\\2")
    # Blanks are by far the most common and need no pattern; cuts inside a run of white space are then taken back.
    marked = pc.replace_substring_regex(pc.replace_substring(texts, " ", "\0 "), f"([{WHITE_SPACE.replace(' ', '', 1)}]+)", "\0\\1")
    return pc.split_pattern(pc.replace_substring_regex(marked, f"([{WHITE_SPACE}])\0", "\\1"), "\0")


class ChunkEncoder:
    """Encodes texts chunk by chunk and remembers recent chunks.

    ``encode_new`` turns a list of chunks into one array of ids each. Two generations of at most
    ``remember`` chunks bound the memory; a forgotten chunk is encoded again, so results never change.
    """

    def __init__(self, encode_new: Callable[[list[str]], Iterable[list[int]]], dtype: type = np.int32, remember: int = 400_000):
        self._encode_new, self._dtype, self._remember = encode_new, dtype, remember
        self._recent: dict[str, bytes] = {"": b""}
        self._older: dict[str, bytes] = {}

    def _look_up(self, chunks: list[str]) -> list[bytes]:
        """The ids of distinct chunks."""
        if len(self._recent) > self._remember:
            self._older, self._recent = self._recent, {"": b""}
        recent, older = self._recent, self._older
        found = list(map(recent.get, chunks))
        new, broken = [], []
        for i, ids in enumerate(found):
            if ids is None:
                chunk = chunks[i]
                if (ids := older.get(chunk)) is not None:
                    found[i] = recent[chunk] = ids
                elif chunk[0] == "\n" and _BREAK_AND_WORD.fullmatch(chunk):
                    broken.append(chunk)
                else:
                    new.append(chunk)
        new += {part for chunk in broken for part in ("\n", chunk[1:]) if part not in recent}.difference(new)
        for chunk, ids in zip(new, self._encode_new(new)):
            recent[chunk] = np.array(ids, self._dtype).tobytes()
        for chunk in broken:
            recent[chunk] = recent["\n"] + recent[chunk[1:]]
        return list(map(recent.__getitem__, chunks)) if new or broken else found

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as raw little-endian integers; a null text has none."""
        ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(texts):
            before = ends[at - 1] if at else 0
            upto = max(int(np.searchsorted(ends, before + GROUP_BYTES, "right")), at + 1)
            yield from self._encode_group(texts.slice(at, upto - at))
            at = upto

    def _encode_group(self, texts: pa.Array) -> Iterator[bytes]:
        cut = cut_texts(texts.cast(pa.large_string()), marks=True)
        chunks = cut.flatten().dictionary_encode()
        ids = pa.array(self._look_up(chunks.dictionary.to_pylist()), pa.large_binary()).take(chunks.indices)
        if not len(ids):
            yield from [b""] * len(texts)
            return
        _, starts, data = ids.buffers()
        ends = np.frombuffer(starts, np.int64)[np.concatenate([[0], np.cumsum(cut.value_lengths().to_numpy())])].tolist()
        for start, end in zip(ends, ends[1:]):
            yield data[start:end].to_pybytes()


def list_array(payloads: list[bytes]) -> pa.Array:
    """One Arrow list of 32-bit ids per payload."""
    ends = np.cumsum([0] + [len(p) // 4 for p in payloads])
    if ends[-1] >= 2**31:
        raise ValueError("a batch holds more than 2^31 ids; lower spark.sql.execution.arrow.maxRecordsPerBatch")
    ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(payloads))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)
