"""Quality rules: how far a document's characters and common words diverge from its language.

References are counted over all documents of each language: a histogram of character classes and one of
the language's most common words. A document's own histograms are compared with them by Jensen-Shannon
distance. Short documents have noisy histograms, so each comparison has a minimum length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milkrun.session import stage

_BLANKS = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
#: Classes of UTF-8 bytes. Bytes after the first of a character have none, so each character counts once.
_CLASS_BYTES = {
    "lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "blank": _BLANKS,
    "stop": b".,;:'-\"()", "mark": b"!?/@_=+~^`\\[]{}", "symbol": _SYMBOLS,
    "two_byte": range(0xC0, 0xE0), "longer": range(0xE0, 0x100),
}
CLASSES = tuple(_CLASS_BYTES)
_CLASS_TABLE = np.array([[byte in members for members in _CLASS_BYTES.values()] for byte in range(256)], np.int64)
_STARTS = np.array([byte & 0xC0 != 0x80 for byte in range(256)], np.int64)
_BLANK_BYTES, _SYMBOL_BYTES = list(_BLANKS), list(_SYMBOLS)

#: References of up to this number of languages (some 3 kB each) are sent to all tasks; more are joined to the documents.
MAX_SENT_LANGUAGES = 5_000


@dataclass(frozen=True)
class QualityLimits:
    """A document fails a comparison above these distances (0 equal, 1 disjoint), if it has the length."""

    class_distance: float = 0.27
    min_chars: int = 250
    word_distance: float = 0.55
    min_words: int = 50
    common_words: int = 100


def js_distance(left: np.ndarray, right: np.ndarray) -> float:
    """The square root of the Jensen-Shannon divergence (base 2) of two histograms; 0 if one is empty."""
    if not left.sum() or not right.sum():
        return 0.0
    p, q = left / left.sum(), right / right.sum()
    middle = (p + q) / 2
    part = lambda x: float(np.sum(x[x > 0] * np.log2(x[x > 0] / middle[x > 0])))
    return max(0.0, (part(p) + part(q)) / 2) ** 0.5


def repeated_window_words(words: list[bytes], size: int = 5) -> int:
    """How many words stand in a window of ``size`` words that the text holds twice or more."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, reach = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + size - max(at, reach)
            reach = at + size
    return covered


def duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(_BLANKS)]
    return len(lines) - len(set(lines))


def _byte_counts(text: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(text, np.uint8), minlength=256)


def language_references(documents: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """(lang, reference): per language, counts of character classes, of the most common words and of all words.

    Null languages form one of their own, named by an empty text. Every language with a word has a row, whatever its share.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}
        classes: dict[str, np.ndarray] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, found in words.items():
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(found), pa.string()), pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())],
                    ["lang", "word", "n"])
            words.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                words.setdefault(lang, Counter()).update(data.split())
                classes[lang] = classes.get(lang, 0) + _byte_counts(data) @ _CLASS_TABLE
            if sum(map(len, words.values())) > 200_000:
                yield from flush()
        yield from flush()
        for lang, counts in classes.items():  # a blank never stands in a word, so these keys are free
            names = [b" " + name.encode() for name in CLASSES]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(names), pa.string()), pa.array(names, pa.binary()), pa.array(counts)],
                                             ["lang", "word", "n"])

    texts = documents.select(F.coalesce("lang", F.lit("")).alias("lang"), "text")
    counts = stage(texts.mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")),
                   "word-counts")
    is_class = F.substring("word", 1, 1) == F.lit(b" ")
    most = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    common = counts.where(~is_class).withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= limits.common_words).groupBy(
        "lang").agg(F.sort_array(F.collect_list(F.struct("rank", "word", "n"))).alias("common"))
    of_class = lambda name: F.coalesce(F.sum(F.when(F.col("word") == F.lit(b" " + name.encode()), F.col("n"))), F.lit(0))
    sums = counts.groupBy("lang").agg(F.array(*map(of_class, CLASSES)).alias("classes"), F.sum(F.when(~is_class, F.col("n"))).alias("total"))
    return sums.join(common, "lang").select("lang", F.struct(
        "lang", "classes", F.col("common.word").alias("words"), F.col("common.n").alias("counts"), "total").alias("reference"))


def with_references(documents: DataFrame, limits: QualityLimits) -> tuple[DataFrame, dict]:
    """((row, reference), references by language): each document as a struct, beside its language's name.

    Where there are too many languages to send to all tasks, the reference itself stands beside the document.
    """
    references = stage(language_references(documents, limits), "language-references")
    rows = documents.select(F.struct("*").alias("row"), F.coalesce("lang", F.lit("")).alias("lang"))
    if references.count() <= MAX_SENT_LANGUAGES:
        return rows.select("row", F.col("lang").alias("reference")), {r["lang"]: r["reference"].asDict() for r in references.collect()}
    return rows.join(references, "lang", "left").select("row", "reference"), {}


PROFILE = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    class_distance double, word_distance double"""


def profile(text: Column | str, reference: Column | str, limits: QualityLimits, sent: dict) -> Column:
    """A struct of word, line and symbol counts and both distances, null below the minimum length."""

    def one(data: bytes, known: tuple | None) -> tuple:
        words, counts = data.split(), _byte_counts(data)
        chars = int(counts @ _STARTS)
        class_distance = word_distance = None
        if known:
            classes, common, expected = known
            if chars >= limits.min_chars:
                class_distance = js_distance(counts @ _CLASS_TABLE, classes)
            if len(words) >= limits.min_words:
                found = Counter(filter(set(common).__contains__, words))
                own = [found[word] for word in common]
                word_distance = js_distance(np.array([*own, len(words) - sum(own)]), expected)
        return (len(words), chars - int(counts[_BLANK_BYTES].sum()), int(counts[_SYMBOL_BYTES].sum()), duplicate_lines(data),
                repeated_window_words(words), class_distance, word_distance)

    @F.arrow_udf(f"struct<{PROFILE}>")
    def run(texts: pa.Array, references: pa.Array) -> pa.Array:
        known: dict[str | None, tuple | None] = {None: None}
        rows = []
        joined = pa.types.is_struct(references.type)
        for i, (text, lang) in enumerate(zip(texts, (references.field("lang") if joined else references).to_pylist())):
            if lang not in known:
                ref = references[i].as_py() if joined else sent.get(lang)
                if ref is None:  # a language without words
                    known[lang] = None
                    rows.append(one(text.as_buffer().to_pybytes() if text.is_valid else b"", None))
                    continue
                known[lang] = np.array(ref["classes"]), ref["words"], np.array([*ref["counts"], ref["total"] - sum(ref["counts"])])
            rows.append(one(text.as_buffer().to_pybytes() if text.is_valid else b"", known[lang]))
        types = [pa.int64()] * 5 + [pa.float64()] * 2
        names = [field.split()[0] for field in PROFILE.split(",")]
        columns = list(zip(*rows)) or [[]] * 7
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return run(text, reference)


def judge(found: Column, limits: QualityLimits) -> tuple[Column, Column]:
    """(base_failed, kept): too few words or mostly repeated ones fail at once, then both distances count."""
    failed = (found["n_words"] < 10) | (100 * found["n_repeat_words"] > 20 * found["n_words"])
    diverges = (F.coalesce(found["class_distance"], F.lit(0.0)) > limits.class_distance) | (
        F.coalesce(found["word_distance"], F.lit(0.0)) > limits.word_distance)
    return failed, ~failed & ~diverges


def quality_report(documents: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """One row per document with its counts, distances and verdict.

    Null texts have no words and fail. Null languages are compared with each other. Repeated rows stay.
    """
    rows, sent = with_references(documents.select("doc_id", "text", "lang"), limits)
    rows = rows.select("row.doc_id", profile("row.text", "reference", limits, sent).alias("p"))
    failed, kept = judge(F.col("p"), limits)
    return rows.select("doc_id", "p.n_words", "p.word_chars", "p.n_symbols", "p.n_dup_lines", "p.n_repeat_words",
                       failed.alias("base_failed"), kept.alias("kept"), "p.class_distance", "p.word_distance")


def keep_good(documents: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The documents that pass, with all their columns."""
    rows, sent = with_references(documents, limits)
    return rows.where(judge(profile("row.text", "reference", limits, sent), limits)[1]).select("row.*")


def quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quality report of the ``documents`` table."""
    return quality_report(spark.read.parquet(f"{folder}/documents.parquet"))
