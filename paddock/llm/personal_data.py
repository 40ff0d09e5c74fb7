"""Personal data in texts: patterns propose, checks confirm, nearby words adjust the score.

Every kind has a pattern, a check of what it matched (ranges, digit counts, the
Luhn sum of card numbers, the mod-97 sum of bank accounts) and a score. Words
such as "phone" or "account" close by raise it; matches below the threshold are
dropped. The kinds ``email``, ``ip``, ``card`` and ``phone`` are certain enough to
need no such words.

The patterns never retry inside a run of characters that already failed, so a
long run of digits or letters costs no more than any other text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.sources.tables import read_table

NEARBY = 40
CONTEXT_BONUS = 0.4
THRESHOLD = 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn checksum."""

    def part(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * (1 + place % 2)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    parts = F.transform(F.split(F.reverse(digits), ""), part)
    return F.aggregate(parts, F.lit(0), lambda total, p: total + F.coalesce(p, F.lit(0))) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an international bank account number has valid check digits."""
    compact = F.upper(F.regexp_replace(account, " ", ""))
    turned = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))
    values = F.transform(F.split(turned, ""), lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1)
    return F.aggregate(values, F.lit(0), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    check: Callable[[Column], Column]
    score: float
    context: str = r"(?!)"


KINDS = [
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.9, r"(?i)mail|contact"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)(?:\.|$)){4}$"), 0.6, r"(?i)\bip\b|address|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         lambda m: F.length(_digits(m)).between(16, 19) & luhn(_digits(m)), 0.8, r"(?i)card|visa|credit"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda m: F.length(_digits(m)).between(8, 15), 0.6, r"(?i)phone|tel|call|mobile"),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b", mod97, 0.7, r"(?i)iban|account|bank"),
    Kind("local_phone", r"(?<![0-9+(.-])(?<![0-9]\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
         lambda m: F.lit(True), 0.2, r"(?i)phone|\btel\b|call|mobile|telefon|tél"),
]


def _proposals(number: int) -> Column:
    """The matches of one kind with the length of the text before each and the words on both sides."""
    gaps = F.col(f"_gaps{number}")
    return F.transform(F.col(f"_matches{number}"), lambda m, i: F.struct(
        F.lit(number).alias("kind"), i.alias("place"), m.alias("match"), F.length(F.get(gaps, i)).alias("gap"),
        F.concat(F.right(F.get(gaps, i), F.lit(NEARBY)), F.lit(" "), F.left(F.get(gaps, i + 1), F.lit(NEARBY))).alias("nearby")))


def find_personal_data(docs: DataFrame, kinds: list[Kind] | None = None, threshold: float = THRESHOLD) -> DataFrame:
    """The personal data in each text: doc_id and spans, one row per input row.

    ``spans`` is an array of kind (its number in ``kinds``), start, end
    (characters, end exclusive) and score, sorted by kind, then start. Matches of
    one kind never overlap and are taken from the left. NULL and empty texts have
    no spans.
    """
    kinds = kinds or KINDS
    text = F.coalesce("text", F.lit(""))
    found = {}
    for i, kind in enumerate(kinds):
        found[f"_matches{i}"] = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
        found[f"_gaps{i}"] = F.split(text, kind.pattern, -1)
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), *[v.alias(k) for k, v in found.items()])
    rows = rows.select("doc_id", "row", F.explode_outer(F.concat(*[_proposals(i) for i in range(len(kinds))])).alias("p"))
    rows = rows.select("doc_id", "row", "p.*")
    # A match starts after all earlier matches of its kind and the text between them.
    upto = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("end", F.sum(F.col("gap") + F.length("match")).over(upto))
    valid, score = F.lit(False), F.lit(0.0)
    for i, kind in enumerate(kinds):
        mine = F.col("kind") == i
        valid = F.when(mine, kind.check(F.col("match"))).otherwise(valid)
        bonus = F.when(F.col("nearby").rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
        score = F.when(mine, F.least(F.lit(1.0), F.lit(kind.score) + bonus)).otherwise(score)
    span = F.struct("kind", (F.col("end") - F.length("match")).alias("start"), "end", F.col("score"))
    rows = rows.withColumns({"valid": valid, "score": score}).select(
        "doc_id", "row", F.when(F.col("valid") & (F.col("score") >= threshold), span).alias("span"))
    return rows.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list("span")).alias("spans")).drop("row")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data, and how much of each common kind."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    names = F.array(*[F.lit(k.name) for k in KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def counted(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind].name}")

    common = F.filter("spans", lambda s: s["kind"] < 4)
    return found.select("doc_id", *[counted(i) for i in range(4)], F.sha2(listed(common), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
