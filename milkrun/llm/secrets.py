"""Secrets in texts: strict patterns, and weak ones reported only beside the other parts of a credential.

A random-looking string alone proves little. Next to an account name or an endpoint it is likely a
credential. Identifiers, possible secrets and endpoints are therefore collected with their positions, and an
interval join finds the possible secrets that have another part within reach in the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milkrun.llm.spans import SPANS, bind, find, listed, overlaps
from milkrun.session import stage

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex")

#: Parts of a credential that mean little alone.
IDENTIFIER = r"(?i)(?<![a-z0-9])(?:user(?:name)?|login|account|client_?id|key_?id)[\"']?\x20*[:=]\x20*[\"']?[a-z0-9@._-]+"
ENDPOINT = r"(?:https?|ftp|ssh|postgres|mysql|redis|amqp)://[^\s\"'<>]+"
#: Of any length: keys and tokens can be long. Embedded media files are told by what introduces them.
WEAK_SECRET = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?<!data:(?:image|font|audio|video)/[a-z0-9.+-]{1,40};base64,)[A-Za-z0-9+/_-]{16,}+={0,2}(?![A-Za-z0-9+/_-])"

#: Code points between the starts of parts that belong together.
REACH = 300


def confirmed(text: Column) -> dict[str, Column]:
    """Spans of the strict patterns, by kind."""
    value = lambda s: F.regexp_extract(s["text"], ASSIGN, 1)
    return {"assign": F.filter(find(text, ASSIGN), lambda s: F.length(value(s)) >= 6),
            "access": find(text, ACCESS, text.contains("AKIA")), "hex": find(text, HEX)}


def link_parts(parts: DataFrame, reach: int = REACH) -> DataFrame:
    """The weak secrets of ``parts`` (row, role, start, end) that have an identifier or endpoint within ``reach``.

    Positions are cut into stretches of ``reach``. The other parts of a stretch count as one interval from the
    first to the last, so each secret meets at most three intervals, however many parts lie there.
    """
    placed = parts.withColumn("stretch", F.floor(F.col("start") / reach))
    others = placed.where("role <> 'secret'").groupBy("row", "stretch").agg(F.min("start").alias("first"), F.max("start").alias("last"))
    secrets = placed.where("role = 'secret'").select(
        "row", "start", "end", F.explode(F.array(*[F.col("stretch") + i for i in (-1, 0, 1)])).alias("stretch"))
    near = (F.col("first") <= F.col("start") + reach) & (F.col("last") >= F.col("start") - reach)
    return secrets.join(others, ["row", "stretch"]).where(near).select("row", "start", "end").distinct()


def secrets_report(documents: DataFrame) -> DataFrame:
    """One row per document: counts by kind, a digest of the strict spans and the list of all spans.

    Linked weak secrets are listed as ``linked``. Null texts count as empty; repeated rows stay; columns
    besides doc_id and text are ignored.
    """
    text = F.col("text")

    def roles(known: Column) -> Column:
        free = F.filter(find(text, WEAK_SECRET), lambda s: ~overlaps(s, [known[k] for k in KINDS]))
        tag = lambda role: lambda s: F.struct(F.lit(role).alias("role"), s["start"].alias("start"), s["end"].alias("end"))
        parts = F.when(F.size(free) > 0, F.concat(
            F.transform(free, tag("secret")), F.transform(find(text, IDENTIFIER), tag("identifier")),
            F.transform(known["access"], tag("identifier")), F.transform(find(text, ENDPOINT, text.contains("://")), tag("endpoint"))))
        return F.struct(*[known[k].alias(k) for k in KINDS], parts.alias("parts"))

    found = bind(F.struct(*[s.alias(k) for k, s in confirmed(text).items()]), roles)
    base = {kind: F.col(f"found.{kind}") for kind in KINDS}
    rows = stage(documents.select("doc_id", found.alias("found")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "found"), "secret-parts")
    linked = link_parts(rows.select("row", F.explode("found.parts").alias("p")).select("row", "p.*")).groupBy("row").agg(
        F.collect_list(F.struct("start", "end", F.lit("").alias("text"))).alias("linked"))
    spans = {**base, "linked": F.coalesce(F.col("linked").cast(SPANS), F.array().cast(SPANS))}
    return rows.join(linked, "row", "left").select(
        "doc_id", *[F.size(s).cast("long").alias(f"n_{kind}") for kind, s in base.items()],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(spans).alias("spans"))


def secrets_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the ``documents`` table."""
    return secrets_report(spark.read.parquet(f"{folder}/documents.parquet"))
