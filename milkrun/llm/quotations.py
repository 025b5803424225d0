"""Turn messages that quote each other into conversations without quotes.

Lines are parsed by their level of ``>`` marks. Each passage is normalised and hashed; a quoted passage is
linked to the first message of the conversation that said it. A quote that is no whole passage is linked by
short runs of words instead. The nearest quotes tell which message is answered, and messages joined by answers
form a thread.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milkrun.llm.components import connected_components
from milkrun.session import stage

_MARKS = re.compile(r"(?:[ \t]?>)+[ \t]?")
#: A line such as "On Monday Kim wrote:" before a quote.
_INTRODUCTION = re.compile(r"\S.{0,200}(?:wrote|writes|écrit|schrieb|escribió)[ \t]*:[ \t]*\Z")

_PART_ENDS = re.compile(r"(?<=[.!?])\s+|\n")

#: Words of a run, and neighbouring runs of which one is kept. Quotes of RUN + NEIGHBOURS - 1 words or more share a kept run with their source.
RUN, NEIGHBOURS = 4, 4


def passages(text: str) -> list[tuple[int, str]]:
    """(quote level, passage) in order. A passage ends at a blank line or where the level changes."""
    found: list[tuple[int, list[str]]] = []
    fresh = True
    for line in text.split("\n"):
        marks = _MARKS.match(line)
        level, line = (marks[0].count(">"), line[marks.end():]) if marks else (0, line)
        if found and level > found[-1][0] and _INTRODUCTION.match(found[-1][1][-1]):
            found[-1][1].pop()
            if not found[-1][1]:
                found.pop()
        if not line.strip():
            fresh = True
        elif fresh or not found or found[-1][0] != level:
            found.append((level, [line]))
            fresh = False
        else:
            found[-1][1].append(line)
    return [(level, "\n".join(lines)) for level, lines in found]


def passage_key(passage: str) -> int:
    """A hash that ignores case and how lines are broken."""
    return xxhash.xxh3_64_intdigest(" ".join(passage.lower().split())) - 2**63


def run_keys(passage: str) -> set[int]:
    """Hashes of runs of words: the lowest of every few neighbours, so equal stretches of words give equal hashes."""
    words = passage.lower().split()
    hashes = [xxhash.xxh3_64_intdigest(" ".join(words[i:i + RUN])) - 2**63 for i in range(len(words) - RUN + 1)]
    return {min(hashes[i:i + NEIGHBOURS]) for i in range(len(hashes) - NEIGHBOURS + 1)}


def short_parts(passage: str) -> set[int]:
    """Keys of the sentences and lines that are too short for runs."""
    return {passage_key(part) for part in _PART_ENDS.split(passage) if 0 < len(part.split()) < RUN + NEIGHBOURS - 1}


def probes(quote: str) -> list[int]:
    """The keys by which a part of a passage is looked up."""
    return sorted(run_keys(quote) or short_parts(quote))


def said_parts(rows: DataFrame) -> DataFrame:
    """(conv_id, part, source): the first turn of each conversation that said a run of words or a short sentence or line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [list(set().union(*(run_keys(p) | short_parts(p) for _, p in passages(text)))) for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(parts, pa.list_(pa.int64()))], ["conv_id", "turn", "parts"])

    found = rows.select("conv_id", "turn", "text").mapInArrow(run, "conv_id long, turn long, parts array<long>")
    return found.select("conv_id", "turn", F.explode("parts").alias("part")).groupBy("conv_id", "part").agg(F.min("turn").alias("source"))


def parse(messages: DataFrame) -> DataFrame:
    """One row per message with its own text, the keys of its own passages and (level, key, probes) of the quoted ones."""
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                        ("said", pa.list_(pa.int64())), ("quoted", pa.list_(pa.struct([("level", pa.int32()), ("passage", pa.int64()), ("probes", pa.list_(pa.int64()))])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                found = passages(row["text"] or "")
                own = [p for level, p in found if not level]
                rows.append(row | {"text": "\n\n".join(own), "said": [passage_key(p) for p in own],
                                   "quoted": [{"level": level, "passage": passage_key(p), "probes": probes(p)} for level, p in found if level]})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text").mapInArrow(
        run, "conv_id long, turn long, role string, text string, said array<long>, quoted array<struct<level:int,passage:long,probes:array<long>>>")


def rebuild_conversations(messages: DataFrame) -> DataFrame:
    """One row per message (conv_id, turn, role, text) without quotes, with the message it answers and its thread.

    ``reply_to`` is the turn that said the nearest quoted passage, the latest if several did; null without a
    linked quote. A quoted part of a passage counts if one message said at least half of the parts looked up. ``thread`` is the first turn of the thread; by (conv_id, thread, turn) each answer follows
    what it answers. Null texts are empty; messages without conversation or turn answer nothing. Repeated rows stay.
    """
    rows = stage(parse(messages).withColumn("row", F.monotonically_increasing_id()), "messages")
    said = rows.select("conv_id", "turn", F.explode("said").alias("passage")).groupBy("conv_id", "passage").agg(F.min("turn").alias("source"))
    quoted = rows.select("row", "conv_id", "turn", F.posexplode("quoted").alias("at", "q")).select("row", "conv_id", "turn", "at", "q.*")
    quoted = stage(quoted.join(said, ["conv_id", "passage"], "left").withColumn("source", F.when(F.col("source") < F.col("turn"), F.col("source"))).select(
        "row", "conv_id", "turn", "at", "level", "source", F.when(F.col("source").isNull(), F.col("probes")).alias("probes")), "quotes")
    partial = quoted.where("source is null").drop("source")
    parts = said_parts(rows.join(partial.select("conv_id").distinct(), "conv_id", "left_semi"))
    by_part = partial.withColumn("n", F.size("probes")).withColumn("part", F.explode("probes")).join(parts, ["conv_id", "part"]).where("source < turn")
    quote = ["row", "conv_id", "turn", "at", "level"]
    by_part = by_part.groupBy(*quote, "n", "source").agg(F.count("*").alias("found")).where("2 * found >= n").groupBy(*quote).agg(
        F.max_by("source", F.struct("found", "source")).alias("source"))
    whole = quoted.where("source is not null").select(*quote, "source")
    links = whole.unionByName(by_part).groupBy("row", "conv_id", "turn").agg(
        F.max_by("source", F.struct(-F.col("level"), "source")).alias("reply_to"), F.count("*").alias("linked"))
    links = stage(links, "replies")
    at = lambda turn: F.struct(F.col("conv_id").alias("conv_id"), F.col(turn).alias("turn"))
    threads = connected_components(links.select(at("turn").alias("a"), at("reply_to").alias("b"))).select(
        "node.*", F.col("component.turn").alias("thread"))
    return rows.join(links.select("row", "reply_to", "linked"), "row", "left").join(threads, ["conv_id", "turn"], "left").select(
        "conv_id", F.coalesce("thread", "turn").alias("thread"), "turn", "reply_to", "role", "text",
        F.size("quoted").cast("long").alias("n_quoted"), F.coalesce("linked", F.lit(0)).cast("long").alias("n_linked"))
