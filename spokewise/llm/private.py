"""Personal data: patterns propose spans, checksums confirm them, context adjusts their score.

E-mail and network addresses, payment cards and international phone numbers
are reported wherever their form and checksum hold.  Bank accounts and
national identity numbers look like many other codes, so they also need a
score that a passed checksum or a telling word nearby raises.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.columns import chunks, excerpt, let, running


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _mod_97(found: Column) -> Column:
    """Whether an account number, its first four characters moved to the end, leaves 1 modulo 97."""
    plain = F.regexp_replace(found, " ", "")
    moved = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda acc, c: F.when(
        c == "", acc).when(c >= "A", (acc * 100 + F.ascii(c) - 55) % 97)
        .otherwise((acc * 10 + F.ascii(c) - 48) % 97)) == 1


#: Countries by the length of their account numbers, without spaces.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
_IBAN = r"\b(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(
    rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_LENGTHS.items()) + r")\b"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is a character without which no match is possible, to pass over most
    texts quickly.  Repeats are possessive and start at the first character they
    could start at, so a long run of one class takes time in proportion.
    """

    name: str
    pattern: str
    valid: object
    context: str
    score: float
    hint: str | None = None


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), r"mail|contact|write", 0.8, "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}"),
         r"address|server|host|\bip\b", 0.7),
    Kind("card", r"(?=(?:[\x20-]?[0-9]){14})[0-9]++(?:[\x20-][0-9]++)*+",
         lambda m: F.length(_digits(m)).between(14, 19) & F.call_function("luhn_check", _digits(m)),
         r"card|visa|credit|debit|payment", 0.7),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda m: F.length(_digits(m)).between(10, 15), r"phone|call|tel|fax|mobile", 0.8, "+"),
    Kind("iban", _IBAN, _mod_97,
         r"iban|account|bank|transfer", 0.7),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"), r"social|security|\bssn\b|identity", 0.4, "-"),
)
BASE_KINDS = ("email", "ip", "card", "phone")
NEARBY = 40


def _spans(text: Column, kind: Kind, rank: int) -> Column:
    """Start, end and score of each valid match of one kind, in order."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))

    def placed(matches: Column) -> Column:
        # Matches and the pieces between them alternate, so lengths give the places.
        gaps = F.transform(F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(matches)), F.char_length)
        lengths = F.transform(matches, F.char_length)
        steps = F.zip_with(gaps, lengths, lambda gap, length: gap + length)
        ends = let(steps, lambda own: F.slice(running(own, lambda x, y: x + y), F.lit(2), F.size(own)))
        return F.filter(F.zip_with(ends, matches, lambda end, match: F.struct(
            (end - F.char_length(match)).alias("start"), F.lit(rank).alias("rank"),
            end.alias("end"), F.lit(kind.name).alias("kind"), match.alias("match"))), lambda s: kind.valid(s["match"]))

    def scored(spans: Column) -> Column:
        def score(pieces: Column, s: Column) -> Column:
            near = F.lower(excerpt(pieces, F.greatest(s["start"] - NEARBY, F.lit(0)), s["end"] + NEARBY))
            return F.struct(s["start"], s["rank"], s["end"], s["kind"],
                            (F.lit(kind.score) + F.when(near.rlike(kind.context), 0.2).otherwise(0.0)).alias("score"))

        return let(chunks(text), lambda pieces: F.transform(spans, lambda s: score(pieces, s)))

    some = scored(let(found, placed))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>")
    possible = F.size(found) > 0
    return F.when(F.contains(text, F.lit(kind.hint)) & possible if kind.hint else possible, some).otherwise(none)


def find(docs: DataFrame, text: str = "text", *, min_score: float = 0.6) -> DataFrame:
    """Add ``spans``: the personal data of every document, ordered by start, then kind.

    A span has ``start`` and ``end`` (in code points, end exclusive), ``kind``,
    its ``rank`` among the kinds and a ``score`` from 0 to 1.  Spans of one kind never
    overlap; those of different kinds may.  The base kinds are always reported, others
    from ``min_score`` on.  A null text counts as empty; a column named ``spans``
    is replaced.
    """
    raw = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    found = F.concat(*[_spans(raw, k, i) for i, k in enumerate(KINDS)])
    sure = F.filter(found, lambda s: s["kind"].isin(*BASE_KINDS) | (s["score"] >= min_score))
    return docs.withColumn("spans", F.sort_array(sure))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each span of :func:`find` by its kind in angle brackets, such as ``<EMAIL>``.

    Of spans that overlap, the first gives the name and all are covered.  Null
    texts stay null.  The column ``spans`` is dropped.
    """
    raw = F.col(f"`{text}`")

    def covered(spans: Column) -> Column:
        # Where the text before each span, and after the last one, is covered up to.
        reach = let(F.transform(spans, lambda s: s["end"]), lambda ends: running(ends, F.greatest))

        def piece(pieces: Column, s: Column, at: Column) -> Column:
            return F.when(s.isNull(), excerpt(pieces, at, F.char_length(raw))).when(s["start"] >= at, F.concat(
                excerpt(pieces, at, s["start"]), F.lit("<"), F.upper(s["kind"]), F.lit(">"))).otherwise("")

        return let(chunks(raw), lambda pieces: F.array_join(
            F.zip_with(spans, reach, lambda s, at: piece(pieces, s, at)), ""))

    return docs.withColumn(text, F.when(F.size("spans") > 0, covered(F.col("spans"))).otherwise(raw)).drop("spans")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document of ``documents``.

    ``base_sha256`` digests the spans of the four base kinds, ``spans`` lists all as
    ``kind:start:end``.
    """
    docs = find(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return docs.select(
        "doc_id", *[_count(k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
