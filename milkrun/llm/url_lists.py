"""Judge captured URLs by dated lists: an entry counts only if it was active when the page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milkrun.session import stage

#: Longer names are no valid hosts and match no domain.
MAX_HOST = 253


def host_of(url: Column) -> Column:
    return F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)


def plain_url(url: Column) -> Column:
    """The URL without scheme, fragment and final slash, its host in lower case."""
    rest = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?[^/?#]*", "")
    return F.regexp_replace(F.concat(host_of(url), rest), r"/?(?:#.*)?$", "")


def keys_of(url: Column) -> Column:
    """What a list may name to cover a URL: the URL itself, its host and each parent domain of two labels or more."""
    host = F.when(F.length(host_of(url)) <= MAX_HOST, host_of(url)).otherwise("")
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))), lambda i: F.array_join(F.slice(labels, i, MAX_HOST), "."))
    return F.array_distinct(F.concat(F.array(plain_url(url)), F.filter(parents, lambda p: p != "")))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list, entry, since, until): when each entry was active, from dated rows (list, entry, day, listed).

    A row with ``listed`` true adds the entry from that day on, one with false removes it. On the same day
    a removal wins. ``until`` is exclusive and null while the entry is active. Rows with a null are ignored.
    """
    days = entries.where("list is not null and entry is not null and day is not null and listed is not null").groupBy(
        "list", "entry", "day").agg(F.min("listed").alias("listed"))
    following = F.lead("day").over(Window.partitionBy("list", "entry").orderBy("day"))
    return days.withColumn("until", following).where("listed").select("list", "entry", F.col("day").alias("since"), "until")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per capture (page_id, url, fetched): whether it is kept and which lists covered it when fetched.

    Captures are first reduced to distinct names and days, so a site with very many pages joins once a day.
    Captures with a null url or date are covered by no list. Repeated rows stay.
    """
    rows = stage(captures.select("page_id", "url", "fetched").withColumn("row", F.monotonically_increasing_id()), "captures")
    named = rows.where("url is not null and fetched is not null").select("row", "fetched", F.explode(keys_of(F.col("url"))).alias("entry"))
    active = named.select("entry", "fetched").distinct().join(validity_intervals(entries), "entry").where(
        (F.col("since") <= F.col("fetched")) & (F.col("until").isNull() | (F.col("fetched") < F.col("until"))))
    covered = named.join(active.select("entry", "fetched", "list").distinct(), ["entry", "fetched"]).groupBy("row").agg(
        F.array_sort(F.collect_set("list")).alias("lists"))
    return rows.join(covered, "row", "left").select(
        "page_id", "url", "fetched", F.col("lists").isNull().alias("kept"), F.coalesce("lists", F.array().cast("array<string>")).alias("lists"))
