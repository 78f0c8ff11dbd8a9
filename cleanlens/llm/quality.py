"""Quality rules: per-text checks, then lines that too many documents of one host share.

Normalised lines are hashed, and for each host the distinct texts that hold a
line are counted. Lines above the limit are boilerplate, however large the host
is. They are taken out of the text and the word count of each document, and
documents left with too little of their own are rejected. Exact copies of a text count once, so a document is not
rejected for having copies: finding those is another operator's task.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanlens.llm.common import growing, map_texts, read_table, staged, without_lines

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\r\x0b\x0c"
LINE_TEXTS = 20  # a line in more distinct texts of one host is boilerplate
OWN_SHARE = 0.3  # least share of a document's words outside boilerplate
DIGITS = bytes.maketrans(b"0123456789", b"0000000000")


def repeated_words(ids: np.ndarray) -> int:
    """Words covered by three-word windows that occur at least twice in the text."""
    if len(ids) < 4:
        return 0
    ids = ids - ids.min()
    size = int(ids.max()) + 1
    pairs = ids[:-2] * size + ids[1:-1]
    if size >= 1 << 21:  # three ids do not fit one number: renumber the pairs first
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, place, count = np.unique(pairs * size + ids[2:], return_inverse=True, return_counts=True)
    again = count[place] > 1
    covered = np.zeros(len(ids), bool)
    for k in range(3):
        covered[k : len(again) + k] |= again
    return int(covered.sum())


def measure(texts: list[str | None]) -> dict[str, list]:
    """Word, symbol and repetition counts of each text, and its normalised lines with their places from 0."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines")
    out: dict[str, list] = {name: [] for name in names}
    index: dict[bytes, int] = {}
    for text in texts:
        data = (text or "").encode()
        words = data.split()
        ids = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words))
        seen, lines, again = set(), {}, 0
        for at, line in enumerate(data.split(b"\n")):
            parts = line.split()
            if parts:
                again += line in seen
                seen.add(line)
                key = xxhash.xxh64_intdigest(b" ".join(parts).lower().translate(DIGITS)) - (1 << 63)
                found = lines.setdefault(key, {"line": key, "words": 0, "places": []})
                found["words"] += len(parts)
                found["places"].append(at)
        out["n_words"].append(len(words))
        out["word_chars"].append(len(text or "") - (len(data) - len(data.translate(None, BLANKS))))
        out["n_symbols"].append(len(data) - len(data.translate(None, SYMBOLS)))
        out["n_dup_lines"].append(again)
        out["n_repeat_words"].append(repeated_words(ids))
        out["lines"].append(list(lines.values()))
    return out


def judge_quality(docs: DataFrame, host: str = "source", line_texts: int = LINE_TEXTS, own_share: float = OWN_SHARE) -> DataFrame:
    """Judge each row of ``docs`` (doc_id, text and the ``host`` column).

    Returns doc_id, the counts, ``n_boilerplate`` (words in boilerplate lines),
    ``base_failed``, ``kept`` and ``own_text``, the text without boilerplate lines.
    NULL texts count as empty and fail. A NULL host is a host of its own. Repeated
    rows are judged one by one, with one result each.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = docs.select("doc_id", F.xxhash64(host, F.col(host).isNull()).alias("host"), F.xxhash64("text").alias("text_hash"), "text")
    fields = dict.fromkeys(counts, "long") | {"lines": "array<struct<line: long, words: long, places: array<int>>>"}
    # All that is found depends on the host and the text alone, so texts are not written with it.
    measured = map_texts(rows.drop("doc_id"), lambda: measure, fields)
    measured = staged(measured.dropDuplicates(["host", "text_hash"]), "quality")

    lines = measured.select("host", "text_hash", F.inline("lines"))
    shared = lines.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > line_texts)
    shared = staged(shared.select("host", "line"), "boilerplate")
    boilerplate = lines.join(growing(shared), ["host", "line"]).groupBy("host", "text_hash")
    boilerplate = boilerplate.agg(F.sum("words").alias("n_boilerplate"), F.flatten(F.collect_list("places")).alias("places"))
    judged = measured.drop("lines").join(growing(boilerplate), ["host", "text_hash"], "left").fillna(0, ["n_boilerplate"])

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    own = F.col("n_words") - F.col("n_boilerplate")
    judged = judged.withColumn("base_failed", failed)
    judged = judged.withColumn("kept", ~F.col("base_failed") & (own >= own_share * F.col("n_words")))
    judged = rows.join(growing(staged(judged, "verdicts")), ["host", "text_hash"])
    return judged.select("doc_id", *counts, "base_failed", "kept", "n_boilerplate", without_lines(F.col("text"), F.col("places")).alias("own_text"))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict of every document, with its source as the host."""
    return judge_quality(read_table(spark, tables_dir, "documents"))
