"""Personal data in texts: patterns propose spans, checksums confirm, nearby words weigh in.

Addresses, IP numbers, payment cards and phone numbers count whenever their form and checksum
hold. Bank accounts (IBAN) must pass the mod-97 check. Social security numbers have no
checksum, so they count only where a nearby word speaks of one. Positions are code points,
the end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
BASE_KINDS = KINDS[:4]
# The look-behinds and possessive repeats only stop the engine from trying again inside a run
# that has already failed, which would take quadratic time on long runs.
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
# Characters of an account number by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
CONTEXT = {
    "email": re.compile(r"(?i)\b(e-?mail|contact|write to)\b"),
    "ip": re.compile(r"(?i)\b(ip|host|server|address)\b"),
    "card": re.compile(r"(?i)\b(card|visa|mastercard|credit|payment)\b"),
    "phone": re.compile(r"(?i)\b(phone|tel|call|mobile|fax)\b"),
    "iban": re.compile(r"(?i)\b(iban|account|bank)\b"),
    "ssn": re.compile(r"(?i)\b(ssn|social security)\b"),
}
# Confidence from form and checksum alone; a context word adds 0.3.
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.9, "ssn": 0.3}
CONTEXT_CHARS = 40


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mod97(account: str) -> bool:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank accounts, cut to their country's length, as the pattern may take in words behind them."""
    at = 0
    while m := IBAN.search(text, at):
        start, end = m.span()
        if length := IBAN_LENGTHS.get(text[start: start + 2]):
            places = [i for i in range(start, end) if text[i] != " "]
            end = places[length - 1] + 1 if len(places) >= length else start
        account = text[start:end].replace(" ", "")
        whole = end == m.end() or text[end] == " "
        at = start + 1
        if whole and 15 <= len(account) <= 34 and mod97(account):
            yield start, end
            at = end


def _digits(s: str) -> str:
    return re.sub(r"[^0-9]", "", s)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their @ so that long words cost no more than once."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed spans by kind; spans of one kind do not overlap."""
    if "@" in text:
        for start, end in emails(text):
            yield "email", start, end
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if len(m[0]) >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield "card", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()
    for start, end in accounts(text):
        yield "iban", start, end
    for m in SSN.finditer(text):
        yield "ssn", *m.span()


def spans(text: str | None, least: float = 0.5) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` by start, then kind. ``least`` sorts out only kinds that
    form and checksum do not settle."""
    found = []
    for kind, start, end in proposals(text or ""):
        near = text[max(0, start - CONTEXT_CHARS): start] + " " + text[end: end + CONTEXT_CHARS]
        score = min(1.0, PRIOR[kind] + 0.3 * bool(CONTEXT[kind].search(near)))
        if kind in BASE_KINDS or score >= least:
            found.append((kind, start, end, score))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


SPANS = "array<struct<kind: string, start: long, end: long, score: double>>"


def find(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """``id_col`` and ``found``: the personal data of every whole text, one row per input row.

    A NULL or empty text has none. Ids may be NULL or repeated; other columns are dropped.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "score"), s)) for s in spans(t.as_py())] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["id", "found"])

    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text)).mapInArrow(search, f"id {id_type}, found {SPANS}").withColumnRenamed("id", id_col)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of the spans
    of the four basic kinds by which two runs can be compared."""
    found = find(read_table(spark, root, "documents"), "doc_id", "text")
    written = lambda kinds: F.array_join(F.transform(
        F.filter("found", lambda s: s["kind"].isin(*kinds)),
        lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind))
    return found.select(
        "doc_id",
        *(count(k).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(written(BASE_KINDS), 256).alias("base_sha256"), written(KINDS).alias("spans"))
