import hashlib
import random

import pytest
import tiktoken

from milkrun.llm import byte_bpe
from milkrun.llm.byte_bpe import PIECE_PATTERN, ByteBpe, merge_in_rank_order, read_ranks, token_digests
from milkrun.llm.chunks import split_chunks
from milkrun.llm.tokenizer_files import tokenizer_file

RANKS = tokenizer_file("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=PIECE_PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})


def odd_texts():
    """Made-up strings that mix scripts, white space of all kinds and long runs."""
    rng = random.Random(5)
    alphabet = list("abethinor ABC 019 .,'!?\n\t\r\x0b\x0c\x1c\x1f\x85\xa0 　 \0éßñ漢字🙂́")
    made = ["".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(800)]
    return made + ["", " ", "  ", "a  b", "it's  they'll", " \n x", "x" * 5000, "ab" * 3000, " " * 3000, "1 2  3   4",
                   "the cat\xa0 sat", "\xa0\n\nb", "<|endoftext|>"]


def test_ids_equal_the_library(library):
    bpe = ByteBpe(read_ranks(RANKS))
    for text in odd_texts():
        assert "".join(split_chunks(text)) == text
        ids = [i for chunk in bpe.encode_chunks(split_chunks(text)) for i in chunk]
        assert ids == library.encode_ordinary(text), repr(text)
        assert bpe.decode(ids) == text.encode()


def test_neighbours_are_judged_without_merging_again(monkeypatch):
    bpe, rng = ByteBpe(read_ranks(RANKS)), random.Random(6)
    entries = [e for e in bpe.ranks if bpe.ranks[e] in bpe.shorter]
    pairs = [(rng.choice(entries), rng.choice(entries)) for _ in range(2000)]
    pairs += [(e[:k], e[k:]) for e in rng.sample(entries, 1000) for k in range(1, len(e)) if e[:k] in bpe.ranks and e[k:] in bpe.ranks]
    pairs = [(a, b) for a, b in pairs if {bpe.ranks[a], bpe.ranks[b]} <= bpe.shorter.keys()]
    want = [merge_in_rank_order(a + b, bpe.ranks) == [bpe.ranks[a], bpe.ranks[b]] for a, b in pairs]
    monkeypatch.setattr(byte_bpe, "merge_in_rank_order", None)
    assert [bpe.fits(bpe.ranks[a], bpe.ranks[b]) for a, b in pairs] == want and len(set(want)) == 2


def test_digests_of_odd_rows(spark, library):
    texts = odd_texts()[:60] + ["same", "same", None]
    rows = [(i if i else None, t, "clash") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = sorted(tuple(r) for r in token_digests(df, RANKS).collect() if r.doc_id)
    sha = lambda b: hashlib.sha256(b).hexdigest()
    want = []
    for i, text, _ in rows[1:]:
        ids = library.encode_ordinary(text or "")
        want.append((i, len(ids), sha(" ".join(map(str, ids)).encode()), sha((text or "").encode())))
    assert got == sorted(want)
    assert token_digests(df.limit(0), RANKS).count() == 0


def test_workers_forget_chunks_after_a_batch(spark):
    """A worker that goes on with other work would otherwise keep the memory of its last texts."""

    def kept(batches):
        import gc

        import pyarrow as pa

        from milkrun.llm.chunks import ChunkEncoder

        for _ in batches:
            found = [o for o in gc.get_objects() if isinstance(o, ChunkEncoder) and "ByteBpe" in repr(o._encode_new)]
            yield pa.RecordBatch.from_pydict({"encoders": pa.array([len(found)], pa.int64())})

    texts = spark.createDataFrame([("one two",)], "text string").coalesce(1)
    ids = texts.select(byte_bpe.encode("text", RANKS).alias("ids"))
    assert len(ids.head().ids) == 2
    assert [r.encoders for r in ids.mapInArrow(kept, "encoders long").collect()] == [0]
    assert [r.encoders for r in texts.mapInArrow(kept, "encoders long").collect()] == [0]
