"""Language identification with Kneser-Ney character models.

Each language has an interpolated Kneser-Ney model over letters and word
breaks, kept as sorted arrays of packed n-grams. A text belongs to the language
whose model needs the fewest nats per character. Two calibrations on labelled
texts follow: one turns entropies into a confidence, one rejects texts that
even the best model finds stranger than nearly all texts of that language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanlens.llm.common import bounded_sample, id_bucket, map_texts, read_table, staged, text_slices

ORDER = 4  # characters per n-gram; four 16-bit characters fill one 64-bit key
MAX_GRAMS = 400_000  # n-grams that the models keep, the same number for each language
CALIBRATION_TEXTS = 2_000
REJECT_QUANTILE = 0.999
FOLDS, HELD_OUT = 5, 0
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For each 16-bit character its lower-case letter, or a space if it is no letter."""
    lower = [ord(c.lower()) if c.isalpha() and len(c.lower()) == 1 else 32 for c in map(chr, range(1 << 16))]
    return np.array([x if x < 1 << 16 else 32 for x in lower], np.uint16)


def grams_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams of all texts in a row, and where each text begins in that array.

    Runs of other characters become one space; each text begins and ends with one.
    """
    letters = letter_table()
    encoded = [np.frombuffer((t or "").encode("utf-16-le", "surrogatepass"), np.uint16) for t in texts]
    pad = np.full(ORDER - 1, 32, np.uint16)
    chars = letters[np.concatenate([x for t in encoded for x in (pad, t, pad[:1])] or [pad])].astype(np.uint64)
    sizes = np.array([len(t) + ORDER for t in encoded], np.int64)
    ends = np.cumsum(sizes)
    first = ends - sizes
    keep = np.r_[True, (chars[1:] != 32) | (chars[:-1] != 32)]
    for k in range(ORDER - 1):
        keep[first + k] = True
    bare = np.add.reduceat(keep, first, dtype=np.int64) < ORDER if len(texts) else np.zeros(0, bool)
    keep[ends[bare] - 1] = True  # a text without letters still has one n-gram
    place = np.r_[0, np.cumsum(keep)]
    chars, first, ends = chars[keep], place[first], place[ends]
    codes = np.zeros(len(chars), np.uint64)
    for k in range(ORDER):
        codes[ORDER - 1 :] |= chars[k : len(chars) - ORDER + 1 + k] << np.uint64(16 * (ORDER - 1 - k))
    inside = np.ones(len(chars), bool)
    for k in range(ORDER - 1):
        inside[first + k] = False
    place = np.r_[0, np.cumsum(inside)]
    return codes[inside], place[first]


class KneserNey:
    """Interpolated Kneser-Ney probabilities of one language, from the counts of its longest n-grams.

    ``rare`` is how many of these occur once and twice, where ``counts`` doesn't hold them all.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, rare: tuple[int, int] | None = None):
        self.levels = []  # per order, longest first: n-grams, their discounted share, contexts, weight left over
        for n in range(ORDER, 0, -1):
            order = np.argsort(grams)
            grams, counts = grams[order], counts[order].astype(float)
            ones, twos = rare if rare and n == ORDER else ((counts == 1).sum(), (counts == 2).sum())
            cut = min(max(ones / max(ones + 2 * twos, 1), 0.1), 0.9)
            contexts, of = np.unique(grams >> np.uint64(16), return_inverse=True)
            total = np.bincount(of, counts)
            self.levels.append((grams, (counts - cut) / total[of], contexts, cut * np.bincount(of) / total))
            # A shorter n-gram counts the different characters seen before it.
            grams, counts = np.unique(grams & np.uint64((1 << 16 * (n - 1)) - 1), return_counts=True)

    def probability(self, grams: np.ndarray) -> np.ndarray:
        """Probability of the last character of each n-gram after the ones before it."""
        result, weight = np.zeros(len(grams)), np.ones(len(grams))
        for k, (known, share, contexts, left) in enumerate(self.levels):
            part = grams & np.uint64((1 << 16 * (ORDER - k)) - 1)
            at = np.minimum(np.searchsorted(known, part), len(known) - 1)
            result += weight * np.where(known[at] == part, share[at], 0)
            at = np.minimum(np.searchsorted(contexts, part >> np.uint64(16)), len(contexts) - 1)
            weight = weight * np.where(contexts[at] == part >> np.uint64(16), left[at], 1)
        return result + weight / (1 << 16)


@dataclass
class LanguageModels:
    """The models of all languages with one table of every n-gram that any of them has seen."""

    languages: list[str]
    models: list[KneserNey]
    grams: np.ndarray
    costs: np.ndarray  # nats per n-gram and language
    sharpness: float = 5.0
    limits: np.ndarray | None = None

    @classmethod
    def from_counts(
        cls, languages: list[str], grams: np.ndarray, counts: np.ndarray, rare: dict[str, tuple[int, int]] | None = None
    ) -> LanguageModels:
        names, of = np.unique(np.array(languages, object).astype(str), return_inverse=True)
        models = [KneserNey(grams[of == k], counts[of == k], (rare or {}).get(name)) for k, name in enumerate(names)]
        known = np.unique(grams)
        costs = np.stack([-np.log(m.probability(known)) for m in models], 1).astype(np.float32)
        return cls(names.tolist(), models, known, costs)

    def entropies(self, texts: list[str | None]) -> np.ndarray:
        """Nats per character of each text under each language."""
        codes, starts = grams_of(texts)
        at = np.minimum(np.searchsorted(self.grams, codes), len(self.grams) - 1)
        unseen = np.flatnonzero(self.grams[at] != codes)
        table = self.costs
        if len(unseen):
            rare, place = np.unique(codes[unseen], return_inverse=True)
            more = np.stack([-np.log(m.probability(rare)) for m in self.models], 1).astype(np.float32)
            at[unseen], table = place + len(table), np.concatenate([table, more])
        size = np.diff(np.r_[starts, len(codes)])
        sums = [np.add.reduceat(table[:, k][at], starts, dtype=np.float64) for k in range(len(self.models))]
        return np.stack(sums, 1) / size[:, None]

    def confidence(self, entropy: np.ndarray) -> np.ndarray:
        p = np.exp(-self.sharpness * (entropy - entropy.min(1, keepdims=True)))
        return p / p.sum(1, keepdims=True)

    def calibrate(self, texts: list[str], languages: list[str]) -> None:
        """Fit the confidence and the rejection limits to labelled texts."""
        entropy = self.entropies(texts)
        true = np.array([self.languages.index(x) for x in languages])
        right = np.arange(len(true))
        tried = np.geomspace(0.5, 50, 40)
        loss = []
        for self.sharpness in tried:
            loss.append(-np.log(self.confidence(entropy)[right, true] + 1e-9).mean())
        self.sharpness = float(tried[int(np.argmin(loss))])
        own = entropy[right, true]
        self.limits = np.array(
            [np.quantile(own[true == k], REJECT_QUANTILE) if (true == k).any() else np.inf for k in range(len(self.models))]
        )


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each packed n-gram occurs in the texts of each language; sums per batch, then over all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            languages = np.array(batch.column("lang").to_pylist(), object)
            texts = batch.column("text").to_pylist()
            for name in sorted(set(languages)):
                codes, _ = grams_of([texts[k] for k in np.flatnonzero(languages == name)])
                grams, counts = np.unique(codes, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)],
                    names=["lang", "gram", "n"],
                )

    counted = docs.select("lang", "text").mapInArrow(run, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def commonest_grams(counts: DataFrame, most: int) -> tuple[DataFrame, dict[str, tuple[int, int]]]:
    """The commonest n-grams of each language, and how many of all its n-grams occur once and twice.

    ``counts`` has lang, gram and n. The languages share ``most`` n-grams equally, so a rare one
    keeps as many as a common one. How many n-grams occur n times tells which n to keep;
    of those at the limit a hash picks as many as there is room for.
    """
    levels = staged(counts.groupBy("lang", "n").agg(F.count("*").alias("grams")), "gram-levels")
    rare = {}
    for row in levels.groupBy("lang").agg(*[F.sum(F.when(F.col("n") == n, F.col("grams")).otherwise(0)).alias(f"n{n}") for n in (1, 2)]).collect():
        rare[row["lang"]] = (row["n1"], row["n2"])
    upto = F.sum("grams").over(Window.partitionBy("lang").orderBy(F.desc("n")))
    room = (most // max(len(rare), 1) - (upto - F.col("grams"))) / F.col("grams")
    levels = levels.select("lang", "n", room.alias("room")).where("room > 0")
    place = F.pmod(F.xxhash64("gram"), F.lit(1_000_000)) / 1_000_000
    return counts.join(levels, ["lang", "n"]).where(place < F.col("room")).select("lang", "gram", "n"), rare


def fit_languages(docs: DataFrame, most: int = MAX_GRAMS) -> LanguageModels | None:
    """Count n-grams over all labelled texts and build the models.

    ``docs`` has doc_id, text and lang; rows with a NULL text or language are
    not used. The models keep about ``most`` n-grams, the commonest of each language,
    which bounds their size whatever the corpus holds. Without any labelled text there is no model.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    top, rare = commonest_grams(staged(count_grams(known), "grams"), most)
    top = top.toPandas().sort_values(["lang", "gram"])
    if top.empty:
        return None
    grams = top["gram"].to_numpy(np.int64).view(np.uint64)
    models = LanguageModels.from_counts(top["lang"].tolist(), grams, top["n"].to_numpy(), rare)
    sample = bounded_sample(known.select("doc_id", "text", "lang"), "doc_id", CALIBRATION_TEXTS).toPandas()
    sample = sample[sample["lang"].isin(models.languages)]
    if len(sample):
        models.calibrate(sample["text"].tolist(), sample["lang"].tolist())
    return models


def identify_languages(docs: DataFrame, models: LanguageModels | None, reject: bool = False) -> DataFrame:
    """Add ``lang_pred``, ``score`` (confidence, 0 to 1) and ``strange`` for each whole ``text``.

    NULL texts and texts without a letter are ``und`` with score 0, as are all
    texts when there is no model. ``strange`` marks texts whose entropy exceeds
    the limit of their language; with ``reject`` these are ``und`` as well. The
    text is dropped; other columns pass through, but for those with the new names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def make():
        models = shared.value

        def work(texts):
            letters = [bool(t) and any(map(str.isalpha, t)) for t in texts]
            if models is None or not any(letters):
                return {"lang_pred": [UNKNOWN] * len(texts), "score": np.zeros(len(texts)), "strange": [False] * len(texts)}
            entropy = models.entropies(texts)
            best = entropy.argmin(1)
            score = models.confidence(entropy)[np.arange(len(texts)), best]
            lowest = entropy.min(1)
            strange = (lowest > models.limits[best]) if models.limits is not None else np.zeros(len(texts), bool)
            strange &= np.array(letters)
            named = np.array(letters) & ~(strange if reject else False)
            return {
                "lang_pred": [models.languages[b] if ok else UNKNOWN for b, ok in zip(best, named)],
                "score": np.where(named, score, 0.0),
                "strange": strange,
            }

        return work

    fields = {"lang_pred": "string", "score": "double", "strange": "boolean"}
    return map_texts(docs.drop(*fields), make, fields)


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from the documents outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(id_bucket(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False))
    models = fit_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), models)
    return found.select("doc_id", "held_out", "lang_pred", "score", "strange")
