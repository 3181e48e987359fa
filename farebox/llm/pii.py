"""Finding and masking personal data in texts.

Regular expressions propose spans; checks confirm them (Luhn for card numbers,
mod-97 for bank accounts, value and length limits for addresses and phone
numbers); context words close to a span raise its score.  Emails, IP addresses,
cards and phone numbers that pass their check always count.  The kinds added
here (bank accounts, identity numbers, dates of birth) need a score of
``MIN_SCORE``.  All of it is column expressions over one row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.expressions import bind, running_maxima, running_totals

MIN_SCORE = 0.6
CONTEXT_CHARS = 40
TOGETHER = 256  # spans masked in one stretch of a text, so that a text of many isn't read from its start for each


class Kind(NamedTuple):
    name: str
    hint: str           # cheap test that any text with a match passes
    pattern: str        # possessive wherever nothing can be given back: linear on long runs
    score: float        # of a span that passes its check
    context: str = ""   # words near the span that add 0.4


# The base kinds, in the order in which spans at one start are listed.
BASE = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+", 0.7),
    Kind("card", r"[0-9][\x20-]?[0-9]", r"[0-9](?:[\x20-]?+[0-9])++", 0.8),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7))

# Characters in a bank account number, by country.  A word after the number could pass for its last group otherwise.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}


def _account_pattern() -> str:
    """Groups of four with or without spaces between them, as many as the country's numbers have."""
    def rest(length: int) -> str:
        groups, more = divmod(length - 4, 4)
        return rf"(?:\x20?+[A-Z0-9]{{4}}){{{groups}}}" + (rf"\x20?+[A-Z0-9]{{{more}}}" if more else "")
    return r"\b(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}{rest(length)}"
        for length, countries in ACCOUNT_LENGTHS.items()) + r")\b"


ADDED = (
    Kind("iban", r"[A-Z]{2}[0-9]{2}", _account_pattern(), 0.9),
    Kind("id_number", r"[0-9]-[0-9]", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3,
         r"(?i)\b(?:ssn|social security|national id|tax id|identity number)\b"),
    Kind("birth_date", r"[0-9][/.-][0-9]", r"(?<![0-9/.-])[0-9]{1,4}[/.-][0-9]{1,2}[/.-][0-9]{2,4}(?![0-9/.-])", 0.2,
         r"(?i)\b(?:born|birth ?date|date of birth|dob|geboren|né le|née le|nacid[oa])\b"))

KINDS = BASE + ADDED
SPAN = "struct<start:int,kind_no:int,end:int,kind:string,value:string,score:double>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod_97(account: Column) -> Column:
    """The remainder of a bank account number, country and check digits moved to the end."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(acc: Column, c: Column) -> Column:
        value = F.conv(c, 36, 10).cast("int")
        return (acc * F.when(value > 9, 100).otherwise(10) + value) % 97
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda acc, c: F.when(
        c == "", acc).otherwise(step(acc, c)))


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "ip":
        high = r"(?:\A|\.)0*+(?:[1-9][0-9]{3,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])(?:\.|\z)"
        return ~value.rlike(high)
    if kind == "card":
        return bind(_digits(value), lambda d: F.length(d).between(12, 19) & F.call_function("luhn_check", d))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    if kind == "iban":
        return _mod_97(value) == 1
    return F.lit(True)


def _matches(text: Column, kind: Kind) -> Column:
    """Leftmost non-overlapping matches with their offsets in code points.

    Splitting at the same matches gives the gaps between them; the running total
    of gap and match lengths is where each match ends.
    """
    def placed(found: Column, gaps: Column) -> Column:
        lengths = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)),
                             lambda m, g: F.length(m) + F.length(g))
        return F.zip_with(found, running_totals(lengths), lambda m, end: F.struct(
            (end - F.length(m)).cast("int").alias("start"), end.cast("int").alias("end"),
            m.alias("value")))
    return bind(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
                lambda found: bind(F.split(text, kind.pattern, -1),
                                   lambda gaps: placed(found, gaps)))


def _spans(text: Column, number: int, kind: Kind) -> Column:
    def scored(m: Column) -> Column:
        score = F.lit(kind.score)
        if kind.context:
            near = F.substring(text, F.greatest(m["start"] - CONTEXT_CHARS, F.lit(0)) + 1,
                               m["end"] - m["start"] + 2 * CONTEXT_CHARS)
            score = score + F.when(near.rlike(kind.context), 0.4).otherwise(0.0)
        return F.struct(m["start"].alias("start"), F.lit(number).alias("kind_no"),
                        m["end"].alias("end"), F.lit(kind.name).alias("kind"),
                        m["value"].alias("value"), score.alias("score"))

    confirmed = F.filter(_matches(text, kind), lambda m: _confirmed(kind.name, m["value"]))
    spans = F.transform(confirmed, scored)
    if kind not in BASE:
        spans = F.filter(spans, lambda s: s["score"] >= MIN_SCORE)
    return F.when(text.rlike(kind.hint), spans.cast(f"array<{SPAN}>")).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def pii_spans(text: Column) -> Column:
    """Spans ordered by start, then kind as in ``KINDS``: start and end (code points,
    end exclusive), kind, value and score.  Spans of different kinds may overlap.
    None for NULL."""
    t = F.coalesce(text, F.lit(""))
    spans = F.sort_array(F.concat(*(_spans(t, i, k) for i, k in enumerate(KINDS))))
    return F.when(t.rlike("[0-9@]"), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_pii(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``pii``, the spans of each text; a column of that name is replaced.

    Rows, repeated ones included, and other columns stay as they are.
    """
    return documents.withColumn("pii", pii_spans(F.col(text)))


def mask_pii(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with every found span replaced by its kind in angle brackets.

    Of overlapping spans the first is named and the rest of the overlap goes
    with it.  Columns stay; a NULL text stays NULL.
    """
    t = F.col(text)

    def stretch(spans: Column) -> Column:
        """The text from the first span's ``before`` to the last span, cut out once and masked."""
        first = spans[0]["before"]

        def piece(part: Column, s: Column) -> Column:
            """What stands between the furthest end so far and a span, then the span's label."""
            gap = F.substring(part, s["before"] - first + 1, F.greatest(s["start"] - s["before"], F.lit(0)))
            return F.concat(gap, F.when(s["start"] >= s["before"], F.concat(F.lit("<"), s["kind"], F.lit(">"))).otherwise(F.lit("")))
        return bind(F.substring(t, first + 1, F.greatest(F.element_at(spans, -1)["start"] - first, F.lit(0))),
                    lambda part: F.array_join(F.transform(spans, lambda s: piece(part, s)), ""))

    def masked(spans: Column) -> Column:
        def joined(furthest: Column) -> Column:
            before = F.concat(F.array(F.lit(0).cast("long")), F.slice(furthest, F.lit(1), F.size(furthest) - 1))
            placed = F.zip_with(before, spans, lambda b, s: F.struct(
                b.cast("int").alias("before"), s["start"].alias("start"), s["kind"].alias("kind")))
            last = F.element_at(furthest, -1).cast("int")
            return F.concat(bind(placed, lambda all_: F.array_join(F.transform(
                F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / TOGETHER).cast("int")),
                lambda i: stretch(F.slice(all_, i * TOGETHER + 1, F.lit(TOGETHER)))), "")), F.substring(t, last + 1, F.length(t)))
        return bind(running_maxima(F.transform(spans, lambda s: s["end"])), joined)
    return documents.withColumn(text, bind(pii_spans(t), lambda spans: F.when(
        F.size(spans) > 0, masked(spans)).otherwise(t)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_pii(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    base = F.filter("pii", lambda s: s["kind_no"] < len(BASE))
    kinds = F.transform("pii", lambda s: s["kind"])
    return find_pii(documents).select(
        "doc_id", *((F.size(kinds) - F.size(F.array_remove(kinds, k.name))).cast("long")
                    .alias(f"n_{k.name}") for k in BASE),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("pii")).alias("spans"))
