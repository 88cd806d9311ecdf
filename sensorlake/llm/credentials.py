"""Secrets in texts, with an estimate of how many guesses a value withstands.

A value that stands where a credential would is cut into known words, dates,
repeats, runs on the keyboard and plain characters, such that the number of
guesses for the whole is least.  Values that remain costly are secrets; cheap
ones are placeholders and ordinary words.
"""

from __future__ import annotations

import base64
import math
import os
import re
from collections.abc import Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.documents import read_table
from sensorlake.llm.spans import base_digest, count_kind, find_spans, joined_spans

#: Base kinds in the order in which spans with the same start are reported.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "credential")

VALUE = r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN = re.compile(rf"(?:password|passwd|secret|token|api_?key){VALUE}", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: Further names of credentials, whose values count only if they are hard to guess.
CONTEXT = re.compile(
    r"(?<![A-Za-z])(?:pass|passphrase|pwd|pin|credentials?|auth|bearer|private_?key|access_?key|signing_?key)"
    r"""["']?(?: *[:=] *| +)["']?([^\s"',;<>]+)""",
    re.IGNORECASE | re.ASCII,
)
MIN_ASSIGN, MIN_ACCESS, MIN_CREDENTIAL = 6, 20, 8
#: Powers of ten of guesses from which a value in a credential's place is a secret.
MIN_GUESS_POWER = 10.0

#: Punctuation that closes a sentence or bracket around a value and is not part of it.
CLOSING = ".:?)]}"

#: Frequent parts of passwords, most frequent first.
WORDS = (
    "password", "qwerty", "admin", "welcome", "letmein", "monkey", "dragon", "login", "master", "hello",
    "secret", "user", "test", "root", "love", "sunshine", "princess", "football", "shadow", "super",
    "changeme", "default", "guest", "summer", "winter", "spring", "autumn", "freedom", "flower", "example",
    "your", "key", "token", "pass", "here", "none", "null", "true", "false", "value", "string", "config",
)
#: Longer words are guessed in parts.
LONGEST_WORD = 20
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
LOOKALIKES = str.maketrans("@4301$5!7", "aaeolssit")
DATE = re.compile(r"(?:19|20)[0-9]{2}(?:[-./]?[01][0-9][-./]?[0-3][0-9])?|[0-3][0-9][-./][01][0-9][-./](?:19|20)?[0-9]{2}")

#: Neighbours on a key row, in either direction.
NEXT_KEY = {(a, b) for row in KEY_ROWS for x, y in zip(row, row[1:]) for a, b in ((x, y), (y, x))}


def _runs(text: str) -> list[tuple[int, int, float]]:
    """Repeats and keyboard walks of three or more characters as (start, end, guess power)."""
    found = []
    for joined, choices in ((lambda a, b: a == b, 36.0), (lambda a, b: (a, b) in NEXT_KEY, 80.0)):
        start = 0
        for i in range(1, len(text) + 1):
            if i == len(text) or not joined(text[i - 1], text[i]):
                if i - start >= 3:
                    found.append((start, i, math.log10(choices * (i - start))))
                start = i
    return found


@cache
def word_ranks(vocabulary_file: str | None = None) -> dict[str, int]:
    """Places of words and word parts by frequency, those of passwords first.

    The others are the pieces of a byte-pair vocabulary, a file of base64
    pieces that were learnt from texts in many languages, the most frequent
    first.  By default it lies in the folder that the environment variable
    TOKENIZER_DIR names.
    """
    ranks = {w: i + 1 for i, w in enumerate(WORDS)}
    with open(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        for line in lines:
            piece = base64.b64decode(line.split()[0]).decode(errors="replace").strip().lower()
            if len(piece) >= 3 and piece.isalpha():
                ranks.setdefault(piece, len(ranks) + 1)
    return ranks


def guess_power(value: str, ranks: Mapping[str, int] | None = None) -> float:
    """Decimal logarithm of the guesses that ``value`` withstands when its cheapest parts are guessed in turn.

    ``ranks`` has the place of each known word, by default those of ``word_ranks``.
    """
    rank = word_ranks() if ranks is None else ranks
    lower = value.lower()
    plain = lower.translate(LOOKALIKES)
    ending: dict[int, list[tuple[int, float]]] = {}
    for start, end, power in _runs(lower):
        ending.setdefault(end, []).append((start, power))
    for m in DATE.finditer(value):
        ending.setdefault(m.end(), []).append((m.start(), math.log10(120 if len(m[0]) == 4 else 120 * 366)))
    least = [0.0]
    for end in range(1, len(value) + 1):
        c = value[end - 1]
        own = 10 if c.isdigit() else 26 if c.isalpha() else 33
        best = least[end - 1] + math.log10(own)
        for start, power in ending.get(end, ()):
            best = min(best, least[start] + power)
        for size in range(3, min(LONGEST_WORD, end) + 1):
            for text in (lower, plain):
                if place := rank.get(text[end - size : end]):
                    spelled = text is plain and lower[end - size : end] != plain[end - size : end]
                    cased = value[end - size : end] != lower[end - size : end]
                    best = min(best, least[end - size] + math.log10(place * (1 + spelled) * (1 + cased) + 1))
        least.append(best)
    return least[-1]


def find_credentials(text: str, ranks: Mapping[str, int] | None = None) -> list[tuple]:
    """All spans of ``text`` as (kind, start, end, value, score, base), by start and kind.

    The score is the value's guess power out of 20.  Base spans are reported
    whatever their score; other credentials only if they are hard to guess
    and outside the base spans.
    """
    found = []
    for m in ASSIGN.finditer(text):
        if len(m[1]) >= MIN_ASSIGN:
            found.append(("assign", *m.span(), m[1]))
    found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    covered = sorted((s[1], s[2]) for s in found)
    out = [(*s, round(min(1.0, guess_power(s[3], ranks) / 20), 3), True) for s in found]
    k, reach = 0, 0
    for m in CONTEXT.finditer(text):
        while k < len(covered) and covered[k][0] < m.end():
            reach = max(reach, covered[k][1])
            k += 1
        value = m[1].rstrip(CLOSING)
        if reach > m.start() or len(value) < MIN_CREDENTIAL:
            continue
        power = guess_power(value, ranks)
        if power >= MIN_GUESS_POWER:
            out.append(("credential", m.start(), m.start(1) + len(value), value, round(min(1.0, power / 20), 3), False))
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


def credentials(docs: DataFrame) -> DataFrame:
    """doc_id and the spans of credentials of each row of ``docs``; null and empty texts have none."""
    return find_spans(docs, partial(find_credentials, ranks=word_ranks()))


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the secrets in each row of ``documents``."""
    return credentials(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_kind(k).alias(f"n_{k}") for k in BASE_KINDS),
        base_digest().alias("base_sha256"),
        joined_spans(F.col("spans")).alias("spans"),
        F.array_max(F.transform("spans", lambda s: s.score)).alias("top_score"),
    )
