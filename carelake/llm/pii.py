"""Personal data in texts: patterns propose, checksums confirm, words before a span adjust its score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# What a secret's name is set to: all between two quotes, or else up to a space, quote, comma or semicolon.
SECRET = r"""(?:"(?:[^"\\\r\n]|\\.){6,}+"|'(?:[^'\\\r\n]|\\.){6,}+'|["']?[^\s"',;]{6,}+)"""
# Countries by the length of their IBANs, those included that use them without being in the registry.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
# Takes the country only and looks ahead for the rest, so that another IBAN can begin within one that proves invalid.
IBAN = "(?<![A-Za-z0-9])(?=((?:{})(?![A-Za-z0-9])))[A-Z]{{2}}".format("|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_COUNTRIES.items()))
# Kinds in the order in which spans at the same place are listed: what must be in a text, the pattern, the
# score of a confirmed span, and words that make it likelier when one of them is close before it.
# Possessive repeats (++) keep the time linear in the length of a text.
KINDS = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, "mail|contact|write"),
    "ip": (".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, "ip|address|host|server|login"),
    "card": ("", r"[0-9](?:[\x20-]?[0-9])++", 0.8, "card|visa|master|amex|credit|debit|pay"),
    "phone": ("+", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, "phone|tel|call|mobile|fax|whatsapp"),
    "iban": ("", IBAN, 0.9, "iban|bank|account|konto|transfer"),
    "ssn": ("-", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.4, "ssn|social|security"),
    "secret": ("", rf"(?i)(?<![A-Za-z0-9])(?:password|passwd|pwd|secret|token|api_?key)[\"']?\x20?[=:]\x20?{SECRET}", 0.7, "login|user|export|config"),
}
ALWAYS = ("email", "ip", "card", "phone")
BEFORE = 40
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"


def remainder_97(iban: Column) -> Column:
    """The number that an IBAN stands for, modulo 97; it is 1 for valid ones."""
    turned = F.concat(F.substring(iban, 5, 40), F.substring(iban, 1, 4))
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).when(
        c >= "A", (rest * 100 + F.ascii(c) - 55) % 97).otherwise((rest * 10 + F.ascii(c) - 48) % 97))


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    checks = {
        "ip": lambda: value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        "card": lambda: F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
        "phone": lambda: F.length(digits).between(9, 15),
        "iban": lambda: remainder_97(F.replace(value, F.lit(" "))) == 1,
        "ssn": lambda: ~value.rlike("^(?:000|666|9..)|-00-|-0000$"),
    }
    return checks[kind]() if kind in checks else F.lit(True)


def spans_of(kind: str, text: Column, values: Column) -> Column:
    """Where the valid ``values``, all matches of the kind's pattern, lie in ``text``, with their scores."""
    _, pattern, score, words = KINDS[kind]
    taken = lambda value: F.lit(2) if kind == "iban" else F.length(value)
    found = F.aggregate(
        F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(values)).alias("gap"), values.alias("value")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans")),
        lambda done, next_: F.struct(
            (done["at"] + F.length(next_["gap"]) + taken(next_["value"])).alias("at"),
            F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(next_["gap"])).alias("start"),
                (done["at"] + F.length(next_["gap"]) + F.length(next_["value"])).alias("end"),
                next_["value"].alias("value")))).alias("spans")),
        lambda done: done["spans"])
    near = lambda span: F.lower(F.substring(text, F.greatest(span["start"] - BEFORE, F.lit(0)) + 1, F.least(span["start"], F.lit(BEFORE)))).rlike(rf"\b(?:{words})")
    return F.transform(F.filter(found, lambda span: is_valid(kind, span["value"])), lambda span: F.struct(
        span["start"].alias("start"), F.lit(list(KINDS).index(kind)).alias("rank"), span["end"].alias("end"), F.lit(kind).alias("kind"),
        F.round(F.lit(score) + F.when(near(span), 0.2).otherwise(0.0), 2).alias("score")))


def find_personal_data(docs: DataFrame, text: str = "text", least_score: float = 0.6, into: str = "personal_data") -> DataFrame:
    """Add an array of (start, rank, end, kind, score), ordered by start and kind; positions count code points, the end is exclusive.

    Matches of a kind are leftmost and do not overlap, except for IBANs; those of different kinds may. Spans that fail
    their checksum or form are dropped. Of the kinds in ``ALWAYS`` every valid span stays, of others
    those that reach ``least_score`` with the words up to 40 code points before them. Null and empty texts
    have an empty array. Rows and other columns stay as they are.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<string>")
    columns = docs.columns
    matched = docs.withColumn(f"{into}_matches", F.struct(*(
        (F.when(F.contains(body, F.lit(needs)), F.regexp_extract_all(body, F.lit(pattern), F.lit(int(kind == "iban")))).otherwise(none) if needs
         else F.regexp_extract_all(body, F.lit(pattern), F.lit(int(kind == "iban")))).alias(kind)
        for kind, (needs, pattern, _, _) in KINDS.items())))
    parts = []
    for kind in KINDS:
        values = F.col(f"{into}_matches")[kind]
        spans = F.when(F.size(values) > 0, spans_of(kind, body, values))
        parts.append(F.coalesce(spans, F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>")))
    found = F.array_sort(F.concat(*parts))
    return matched.select(*columns, F.filter(found, lambda s: s["kind"].isin(*ALWAYS) | (s["score"] >= least_score)).alias(into))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data by ``[KIND]``. Spans that overlap an earlier one are covered by its mark. Other texts stay as they are."""
    into = "personal_data"
    while into in docs.columns:
        into += "_"
    found = find_personal_data(docs, text, into=into)
    body = F.col(text)
    cut = F.aggregate(
        F.col(into), F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda done, span: F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] >= done["at"], F.concat(done["parts"], F.array(
                F.substring(body, done["at"] + 1, span["start"] - done["at"]), F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))))
            .otherwise(done["parts"]).alias("parts")),
        lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(body, done["at"] + 1, F.length(body))))
    return found.withColumn(text, F.when(F.size(into) > 0, cut).otherwise(body)).drop(into)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    place = lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    base = F.filter("personal_data", lambda span: span["kind"].isin(*ALWAYS))
    count = lambda kind: F.size(F.filter("personal_data", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ALWAYS), F.sha2(F.array_join(F.transform(base, place), ","), 256).alias("base_sha256"),
                        F.array_join(F.transform("personal_data", place), ",").alias("spans"))
