"""Personal data in texts: patterns propose, checksums confirm, nearby words adjust the score."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.documents import read_table
from sensorlake.llm.spans import base_digest, count_kind, find_spans, joined_spans

#: Base kinds first, in the order in which spans are reported.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn")

# A digit run is entered at its first digit only, which changes no match and
# keeps the search linear in the text.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: Lower-case words that make a kind more likely when they stand near a span.
CONTEXT = {
    "email": ("mail", "contact", "write", "reach", "address"),
    "ip": ("ip", "host", "server", "address", "login", "client"),
    "card": ("card", "visa", "mastercard", "amex", "credit", "debit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "contact", "whatsapp"),
    "iban": ("iban", "bank", "account", "transfer", "konto", "compte", "cuenta"),
    "ssn": ("ssn", "social", "security", "taxpayer"),
}
#: Words that speak against personal data: numbers of versions, orders and the like.
AGAINST = ("version", "isbn", "order", "invoice", "serial", "example", "sku", "article")
#: Characters before and after a span in which context words count.
NEARBY = 60
#: A kind's score before context; a confirmed checksum is strong evidence.
PATTERN_SCORE = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "ssn": 0.4}
CONTEXT_SCORE = 0.2
#: Kinds outside the base are reported from this score on.
MIN_SCORE = 0.6


def luhn_valid(digits: str) -> bool:
    """Whether the digits pass the Luhn check of payment cards."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mod97_valid(code: str) -> bool:
    """Whether an account number in international form passes its mod-97 check."""
    moved = code[4:] + code[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> list[tuple[int, int]]:
    """Addresses, found from each @ outwards: the name is the longest run before it that is still free."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        host = EMAIL_HOST.match(text, at)
        if host:
            start = at
            while start > free and (text[start - 1] in "._%+-" or (text[start - 1].isascii() and text[start - 1].isalnum())):
                start -= 1
            if start < at:
                free = host.end()
                found.append((start, free))
        at = text.find("@", max(at + 1, free))
    return found


def _ibans(text: str) -> list[tuple[int, int]]:
    """Account numbers; words in capitals behind one are cut off again until the checksum holds."""
    found = []
    for m in IBAN.finditer(text):
        part = m[0]
        while len(part.replace(" ", "")) >= 15:
            if mod97_valid(part.replace(" ", "")):
                found.append((m.start(), m.start() + len(part)))
                break
            part = part.rpartition(" ")[0]
    return found


def _score(kind: str, text: str, start: int, end: int) -> float:
    near = set(re.findall(r"[a-z]+", f"{text[max(0, start - NEARBY):start]} {text[end:end + NEARBY]}".lower()))
    score = PATTERN_SCORE[kind]
    score += CONTEXT_SCORE * (not near.isdisjoint(CONTEXT[kind])) - CONTEXT_SCORE * (not near.isdisjoint(AGAINST))
    return round(min(1.0, max(0.0, score)), 3)


def find_personal_data(text: str) -> list[tuple]:
    """All spans of ``text`` as (kind, start, end, value, score, base), by kind and start.

    Spans of the base kinds are reported whatever their score; the score tells
    how likely they are personal data.  A match that fails its check is
    dropped and not tried again in parts.
    """
    spans = {kind: [] for kind in KINDS}
    spans["email"] = _emails(text)
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            spans["ip"].append(m.span())
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn_valid(digits):
            spans["card"].append(m.span())
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans["phone"].append(m.span())
    spans["iban"] = _ibans(text)
    spans["ssn"] = [m.span() for m in SSN.finditer(text)]
    out = []
    for kind in KINDS:
        for start, end in spans[kind]:
            score = _score(kind, text, start, end)
            if kind in BASE_KINDS or score >= MIN_SCORE:
                out.append((kind, start, end, text[start:end], score, kind in BASE_KINDS))
    return out


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and the spans of personal data of each row of ``docs``; null and empty texts have none."""
    return find_spans(docs, find_personal_data)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the personal data in each row of ``documents``."""
    return personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_kind(k).alias(f"n_{k}") for k in BASE_KINDS),
        base_digest().alias("base_sha256"),
        joined_spans(F.col("spans")).alias("spans"),
        F.array_max(F.transform("spans", lambda s: s.score)).alias("top_score"),
    )
