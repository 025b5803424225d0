import numpy as np
import pyarrow as pa

from milkrun.llm.chunks import ChunkEncoder, cut_texts, split_chunks

#: Made up for the tests.
TEXTS = ["one two", "", None, "  two\n\n three \t", "one\xa0two　", "\n", "é漢 🙂 one,", "\x1c one two "]


def test_texts_are_cut_like_single_ones():
    for texts in (TEXTS, [*TEXTS, "a\0 b  \0"]):
        cut = cut_texts(pa.array(texts, pa.large_string())).to_pylist()
        assert [[chunk for chunk in chunks if chunk] for chunks in cut] == [split_chunks(t or "") for t in texts]


def test_punctuation_behind_words_is_cut_off():
    texts = ["one, two.\") (three)?! 4. é.", None]  # made up for the test
    assert cut_texts(pa.array(texts, pa.large_string()), marks=True).to_pylist() == [
        ["one", ",", " two", ".\")", " (three)?!", " 4.", " é", "."], [""]]


def test_chunks_are_encoded_once_and_may_be_forgotten():
    seen = []

    def code_points(chunks):
        seen.extend(chunks)
        return [[*map(ord, chunk)] for chunk in chunks]

    for remember in (0, 1000):
        seen.clear()
        encoder = ChunkEncoder(code_points, remember=remember)
        for texts in (TEXTS * 3, TEXTS[3:], [], [None]):
            got = [np.frombuffer(ids, np.int32).tolist() for ids in encoder.encode(pa.array(texts, pa.string()).slice(0))]
            assert got == [[*map(ord, t or "")] for t in texts]
    assert len(seen) == len(set(seen))
