"""Find pattern matches in texts with their positions, as column expressions.

Positions count code points from 0; ends are exclusive. Null texts have no matches.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,text:string>>"
#: Matches that are numbered together.
BLOCK = 500


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` or later columns refer to it."""
    return F.transform(F.array(value), use)[0]


def find(text: Column, pattern: str, only_if: Column | None = None) -> Column:
    """The leftmost non-overlapping matches of ``pattern``. ``only_if`` is a cheap test that every match implies."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(hits))
    steps = F.zip_with(gaps, hits, lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")))
    # Appending copies the array, so long lists are put together from blocks.
    blocks = F.transform(F.sequence(F.lit(0), F.greatest(F.size(hits) - 1, F.lit(0)), F.lit(BLOCK)), lambda at: F.slice(steps, at + 1, F.lit(BLOCK)))
    start = lambda state, step: state["at"] + step["gap"]
    end = lambda state, step: start(state, step) + F.length(step["hit"])

    def in_block(at: Column, block: Column) -> Column:
        return F.aggregate(block, F.struct(at.alias("at"), F.array().cast(SPANS).alias("found")),
                           lambda state, step: F.struct(end(state, step).alias("at"), F.array_append(state["found"], F.struct(
                               start(state, step).alias("start"), end(state, step).alias("end"), step["hit"].alias("text"))).cast(SPANS).alias("found")))

    found = F.aggregate(
        blocks, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("found")),
        lambda state, block: bind(in_block(state["at"], block), lambda new: F.struct(
            new["at"].alias("at"), F.array_append(state["found"], new["found"]).cast(f"array<{SPANS}>").alias("found"))),
        lambda state: F.flatten(state["found"]))
    there = text.rlike(pattern) if only_if is None else only_if & text.rlike(pattern)
    return F.when(there, found).otherwise(F.array().cast(SPANS))


def listed(kinds: dict[str, Column]) -> Column:
    """``kind:start:end`` of all spans, comma-joined, by start and then in the order of ``kinds``."""
    def named(order: int, kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("kind"), s["end"].alias("end"),
                                                     F.concat_ws(":", F.lit(kind), s["start"], s["end"]).alias("name")))

    every = F.concat(*[named(i, kind, spans) for i, (kind, spans) in enumerate(kinds.items())])
    return F.array_join(F.transform(F.array_sort(every), lambda s: s["name"]), ",")


def overlaps(span: Column, others: list[Column]) -> Column:
    """Whether ``span`` shares a character with any span of the given arrays."""
    return reduce(lambda a, b: a | b, [F.exists(o, lambda x: (x["start"] < span["end"]) & (span["start"] < x["end"])) for o in others])
