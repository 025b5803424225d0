"""Personal data in texts: strict rules, and boosted trees that find what the rules narrowly miss.

Strict patterns with checks (Luhn sums, number ranges, digit counts) find emails, IP addresses, payment cards
and phone numbers. Looser generators propose many overlapping candidates. Boosted trees learn from the
candidates' layout and surroundings which of them look like confirmed data, also as it is written without a
plus sign, without a country code or with the @ spelled out. Candidates that break a check however they are read
speak against a layout, as do plain numbers that no word before them explains. A threshold calibrated on other documents selects the candidates to redact as well.

Candidates are described by a few small numbers, so all documents together give a short table of distinct
descriptions with counts. The trees learn from that table, and one more pass applies the result.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milkrun.llm.spans import SPANS, bind, find, listed, overlaps

# Possessive quantifiers match the same as greedy ones here and keep long runs from deep recursion.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Candidates: runs of eight digits or more with marks between them, and names around an @ or its spellings.
NUMBER_LIKE = r"(?<![A-Za-z0-9])[+(]?[0-9](?:[\x20().,/-]{0,2}[0-9]){7,}+(?![A-Za-z0-9])"
ADDRESS_LIKE = r"(?<![^\s<(])[A-Za-z0-9._%+-]{1,64}+(?:\x20?[(\[]at[)\]]\x20?|\x20@\x20?|@)[A-Za-z0-9.-]{3,}+"
#: The plus sign and country code of a phone number.
COUNTRY_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})[\x20.-]*"
AT = r"@|[(\[]at[)\]]"
AT_SPELLINGS = (" (at) ", "(at)", " [at] ", "[at]", " @ ")
#: Numbers of other kinds: with marks that no phone or card number has, dates, and four parts like an IP address.
OTHER_NUMBER = (r"[,/]|^[0-9]{4}[.-][0-9]{1,2}[.-][0-9]{1,2}(?![0-9])|^[0-9]{1,2}[.-][0-9]{1,2}[.-][0-9]{4}(?![0-9])"
                r"|^[0-9]+(?:\.[0-9]+){3}$")
#: Words before a candidate that tell what it is.
HINTS = r"(?i)(?:phone|tel|call|mobile|fax|card|visa|iban|account|mail|contact|address)[^A-Za-z0-9]*$"

KINDS = ("email", "ip", "card", "phone")
FEATURES = ("digits", "groups", "longest", "spaces", "dashes", "dots", "brackets", "at", "plus", "hint", "line_start", "sentence_end")
#: The first features say what a candidate looks like and whether a word before it explains it, the others where it stands.
LAYOUT_FEATURES = 10


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(text: Column) -> Column:
    doubled = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    digits = F.transform(F.split(F.reverse(_digits(text)), ""), lambda d, i: doubled(F.coalesce(d.try_cast("int"), F.lit(0)), i))
    return F.aggregate(digits, F.lit(0), lambda total, d: total + d) % 10 == 0


def confirmed(text: Column) -> dict[str, Column]:
    """Spans that pass the strict rules, by kind."""
    length = lambda s: F.length(_digits(s["text"]))
    small = lambda part: F.length(F.regexp_replace(part, "^0+", "")) <= 3
    in_range = lambda s: F.forall(F.split(s["text"], r"\."), lambda p: small(p) & (F.coalesce(p.try_cast("decimal(38,0)"), F.lit(0)) <= 255))
    return {
        "email": find(text, EMAIL, text.contains("@")),
        "ip": F.filter(find(text, IP), in_range),
        "card": F.filter(find(text, CARD), lambda s: length(s).between(12, 19) & _luhn(s["text"])),
        "phone": F.filter(find(text, PHONE, text.contains("+")), lambda s: length(s).between(9, 15)),
    }


def candidates(text: Column) -> Column:
    """Spans that may be personal data. They may overlap each other and the confirmed ones."""
    return F.concat(find(text, NUMBER_LIKE), find(text, ADDRESS_LIKE, text.contains("@") | text.contains("at)") | text.contains("at]")))


def describe(text: Column, span: Column) -> Column:
    """The features of a candidate as small numbers in an array, in the order of FEATURES."""
    own = span["text"]
    count = lambda pattern, most: F.least(F.regexp_count(own, F.lit(pattern)), F.lit(most))
    before = F.substring(text, F.greatest(span["start"] - 19, F.lit(1)), F.least(span["start"], F.lit(20)))
    after = F.substring(text, span["end"] + 1, F.lit(1))
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("int")
    longest = F.array_max(F.transform(F.split(own, "[^0-9]+"), F.length))
    return F.array(
        F.least(F.length(_digits(own)), F.lit(20)), count("[0-9]+", 6), F.least(longest, F.lit(17)), count(r"\x20", 3), count("-", 3),
        count(r"\.", 4), count(r"[()]", 2), count("@", 1), count(r"^\+", 1), flag(before.rlike(HINTS)), flag((before == "") | before.endswith("\n")),
        flag((after == "") | after.isin(".", ",", ";", "\n")))


def plain_number(span: Column) -> Column:
    """Whether a candidate is one run of digits, as many order numbers and other counts are."""
    return span["text"].rlike("^[0-9]+$")


def loosened(span: Column) -> Column:
    """A confirmed candidate in the looser spellings that the strict rules miss."""
    own = span["text"]
    spelled = F.when(own.startswith("+"), F.array(F.substring(own, 2, 2**31 - 1), F.regexp_replace(own, COUNTRY_CODE, ""))).when(
        own.contains("@"), F.array(*[F.regexp_replace(own, r"\x20?@\x20?", at) for at in AT_SPELLINGS])).otherwise(F.array().cast("array<string>"))
    return F.transform(spelled, lambda t: F.struct(span["start"].alias("start"), span["end"].alias("end"), t.alias("text")))


def refuted(span: Column) -> Column:
    """Whether an unconfirmed candidate breaks a check in any spelling: no domain, a wrong digit count or sum, another kind of number."""
    own = span["text"]
    domain = own.rlike(rf"(?:{AT})\x20?[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    return F.when(own.rlike(AT), ~domain).otherwise(~F.length(_digits(own)).between(9, 11) | own.rlike(OTHER_NUMBER))


def learn(documents: DataFrame, precision: float = 0.98, trees: int = 10) -> list[str]:
    """The descriptions (numbers joined by commas) whose score passes the calibrated threshold.

    Documents are split by a hash of the text: half teach the trees, the other half set the threshold, the
    lowest score from which on at least ``precision`` of the candidates are confirmed. Refuted candidates and
    plain numbers without a hint are the counterexamples, unless confirmed data in a looser spelling has their layout. Candidates that are neither
    are only scored. Without confirmed ones nothing is selected; without counterexamples, the layouts of looser spellings.
    """
    text = F.col("text")

    def labelled(span: Column, known: Column) -> Column:
        hinted = describe(text, span)[FEATURES.index("hint")] == 1
        one = lambda s, y, loose: F.struct(describe(text, s).alias("x"), y.cast("double").alias("y"), F.lit(loose).alias("loose"))
        looser = F.filter(F.when(known, loosened(span)).otherwise(F.array().cast(SPANS)), lambda s: hinted | ~plain_number(s))
        return F.concat(F.array(one(span, F.when(known, 1).when(refuted(span) | (plain_number(span) & ~hinted), 0), False)), F.transform(looser, lambda s: one(s, F.lit(1), True)))

    rows = documents.select("text").where(text.rlike(NUMBER_LIKE) | text.rlike(ADDRESS_LIKE))
    told = rows.select((F.xxhash64("text") % 2 == 0).alias("teach"), F.explode(bind(_confirmed_struct(text), lambda known: F.flatten(F.transform(
        candidates(text), lambda s: labelled(s, overlaps(s, [known[k] for k in KINDS])))))).alias("c"))
    table = told.groupBy("teach", "c.x", "c.y", "c.loose").agg(F.count("*").cast("double").alias("n"))
    table = table.withColumn("loose", F.max("loose").over(Window.partitionBy(F.slice("x", 1, LAYOUT_FEATURES))))
    table = table.withColumn("y", F.when(~F.col("loose") | (F.col("y") > 0), F.col("y")))
    table = table.select("teach", "y", "n", "x", "loose", *[F.col("x")[i].cast("double").alias(f) for i, f in enumerate(FEATURES)]).coalesce(1)
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table).cache()
    try:
        listed_once = lambda rows: [r[0] for r in rows.select(F.concat_ws(",", F.col("x").cast("array<string>"))).distinct().collect()]
        teach = table.where("teach and y is not null")
        if teach.select("y").distinct().count() < 2:
            return listed_once(table.where("loose"))
        model = GBTClassifier(labelCol="y", weightCol="n", maxIter=trees, maxDepth=3, seed=1).fit(teach)
        scored = model.transform(table).withColumn("score", vector_to_array("probability")[1])
        down = Window.orderBy(F.desc("score")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        right = F.sum(F.col("n") * F.col("y")).over(down) / F.sum("n").over(down)
        lowest = scored.where("not teach and y is not null").withColumn("precision", right).where(F.col("precision") >= precision).agg(F.min("score")).first()[0]
        if lowest is None:
            return []
        return listed_once(scored.where(F.col("score") >= lowest))
    finally:
        table.unpersist()


def _confirmed_struct(text: Column) -> Column:
    return F.struct(*[spans.alias(kind) for kind, spans in confirmed(text).items()])


def find_personal_data(text: Column, selected: list[str]) -> Column:
    """A struct of arrays: confirmed spans by kind, and as ``likely`` the selected candidates that touch none of them."""
    key = lambda s: F.concat_ws(",", describe(text, s).cast("array<string>"))

    def with_likely(known: Column) -> Column:
        each = [known[kind] for kind in KINDS]
        likely = F.filter(candidates(text), lambda s: key(s).isin(selected) & ~overlaps(s, each)) if selected else F.array().cast(SPANS)
        return F.struct(*[spans.alias(kind) for kind, spans in zip(KINDS, each)], likely.alias("likely"))

    return bind(_confirmed_struct(text), with_likely)


def personal_data_report(documents: DataFrame) -> DataFrame:
    """One row per document: counts by kind, a digest of the confirmed spans and the list of all spans.

    Null texts count as empty; repeated rows stay; columns besides doc_id and text are ignored.
    """
    rows = documents.select("doc_id", find_personal_data(F.col("text"), learn(documents)).alias("found"))
    spans = {kind: F.col(f"found.{kind}") for kind in (*KINDS, "likely")}
    base = {kind: spans[kind] for kind in KINDS}
    return rows.select("doc_id", *[F.size(s).cast("long").alias(f"n_{kind}") for kind, s in base.items()],
                       F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(spans).alias("spans"))


def redact(documents: DataFrame) -> DataFrame:
    """The documents with each found span replaced by its kind in angle brackets; all columns stay.

    Where spans overlap, the one that starts first is replaced and the others with it. ``n_chars`` is counted again if present.
    """
    def marked(found: Column, kind: str) -> Column:
        return F.transform(found[kind], lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(f"<{kind}>").alias("mark")))

    every = bind(find_personal_data(F.col("text"), learn(documents)),
                 lambda found: F.array_sort(F.concat(*[marked(found, kind) for kind in (*KINDS, "likely")])))
    rows = documents.select(F.struct("*").alias("row"), every.alias("spans"))
    spans = F.col("spans")
    text = F.col("row.text")
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    between = lambda s, x: F.substring(text, s["at"] + 1, x["start"] - s["at"])
    step = lambda s, x: F.when(x["start"] >= s["at"], F.struct(x["end"].alias("at"), F.concat(s["parts"], F.array(between(s, x), x["mark"])).alias(
        "parts"))).otherwise(F.struct(F.greatest(s["at"], x["end"]).alias("at"), s["parts"].alias("parts")))
    clean = F.aggregate(spans, state, step, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    rows = rows.select("row", bind(F.when(F.size(spans) > 0, clean).otherwise(text), lambda new: new).alias("new_text"))
    changed = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return rows.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in documents.columns])


def personal_data_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the ``documents`` table."""
    return personal_data_report(spark.read.parquet(f"{folder}/documents.parquet"))
