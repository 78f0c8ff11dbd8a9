"""Secrets in texts: fixed credential patterns, and guess costs for other values.

Three patterns find assigned credentials, access keys and hexadecimal runs.
Other values that stand where a credential would are priced as an attacker
would: the cheapest way to build the value out of common words, dates, repeats,
keyboard walks and brute-forced characters. Values that cost too many guesses
to be an ordinary word are secrets too.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanlens.llm.common import map_texts, read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGN_LENGTH = 12
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
# Where a credential may stand: more names than above, and any characters in the value.
CONTEXT = re.compile(
    r"""(?:password|passwd|passphrase|pwd|secret|token|api_?key|credentials?)["']?\x20*[:=]\x20*["']?([^\s"']{6,})""",
    re.ASCII | re.IGNORECASE,
)
CONTEXT_WORDS = (*KEYWORDS, "passphrase", "pwd", "credential")
KINDS = ("assign", "access", "hex", "guess")

COMMON_WORDS = 20_000
SECRET_COST = 8.0  # decimal logarithm of the guesses from which a value is a secret
ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
NEXT_KEYS = {a + b for row in ROWS for a, b in (*zip(row, row[1:]), *zip(row[1:], row))}
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
LONGEST_WORD = 24


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """Decimal logarithm of the guesses that the cheapest segmentation of a value takes.

    ``ranks`` gives the place of each common word, from 1. Every segment costs
    its own guesses and a factor of two for choosing its kind.
    """
    low, n, choice = value.lower(), len(value), math.log10(2)
    best = [0.0] + [math.inf] * n

    def offer(end: int, cost: float) -> None:
        best[end] = min(best[end], cost)

    for start in range(n):
        here = best[start]
        char = value[start]
        size = 10 if char.isdigit() else 26 if char.islower() else 52 if char.isalpha() else 95
        offer(start + 1, here + math.log10(size))
        here += choice
        for end in range(start + 3, min(n, start + LONGEST_WORD) + 1):
            if (rank := ranks.get(low[start:end])) is not None:
                capitals = sum(map(str.isupper, value[start:end]))
                offer(end, here + math.log10(rank) + (math.log10(2) * min(capitals, 4) if capitals else 0))
        if date := DATE.match(value, start):
            offer(date.end(), here + (math.log10(100) if len(date[0]) == 4 else math.log10(36_500)))
        end = start + 1
        while end < n and low[end - 1] + low[end] in NEXT_KEYS:
            end += 1
            if end - start >= 3:
                offer(end, here + math.log10(46 * (end - start)))
        for unit in (1, 2, 3):  # the repeated unit is brute-forced once
            end = start + unit
            while value[end : end + unit] == value[start : start + unit] and end + unit <= n:
                end += unit
                if end - start >= 3:
                    offer(end, here + unit * math.log10(size) + math.log10(end - start))
    return best[n]


def find_secrets(text: str, ranks: dict[str, int], secret_cost: float = SECRET_COST) -> list[tuple[int, int, str]]:
    """Start, kind number and end of every secret of a text, in that order."""
    low = text.lower() if text.isascii() else text.translate(ASCII_LOWER)
    found: list[tuple[int, int, int]] = []
    if any(word in low for word in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if any(word in low for word in CONTEXT_WORDS):
        known = [(start, end) for start, _, end in found]
        for m in CONTEXT.finditer(text):
            if not any(a < m.end(1) and m.start(1) < b for a, b in known) and guess_cost(m[1], ranks) >= secret_cost:
                found.append((m.start(1), 3, m.end(1)))
    return sorted(found)


ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def common_words(docs: DataFrame, most: int = COMMON_WORDS) -> dict[str, int]:
    """Rank of the commonest lower-case words of all texts; at most ``most`` of them."""
    words = F.explode(F.split(F.lower("text"), r"[^\p{L}]+"))
    counts = docs.select(words.alias("word")).where(F.length("word").between(3, LONGEST_WORD)).groupBy("word").count()
    top = counts.orderBy(F.desc("count"), "word").limit(most).collect()
    return {row["word"]: rank for rank, row in enumerate(top, 1)}


def scan_secrets(docs: DataFrame, ranks: dict[str, int], secret_cost: float = SECRET_COST) -> DataFrame:
    """Add ``secrets``, the spans found in each whole ``text``, by start and then kind.

    Each span has kind, start and end, in code points with the end exclusive. A
    NULL text has none. The text is dropped; other columns pass through, but for
    one already named secrets.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # a bounded list of words

    def make():
        ranks = shared.value

        def work(texts):
            spans = [find_secrets(t, ranks, secret_cost) if t else [] for t in texts]
            return {"secrets": [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in found] for found in spans]}

        return work

    return map_texts(docs.drop("secrets"), make, {"secrets": "array<struct<kind: string, start: int, end: int>>"})


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the pattern spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = scan_secrets(docs, common_words(docs))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = listed(F.filter("secrets", lambda s: s["kind"] != "guess"))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(base.cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
