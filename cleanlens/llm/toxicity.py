"""Toxicity scores from subword-bag embeddings and a linear softmax.

Every word is a bag of character n-grams, so a misspelling the model never saw
shares most of its vector with the word it imitates. The subword vectors of a
few neighbouring words are averaged and go through a linear softmax; a text is
as toxic as its most toxic window, however long the rest of it is. Vectors and
softmax are trained jointly on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanlens.llm.common import id_bucket, map_texts, read_table

BUCKETS = 1 << 17
GRAMS = (3, 4, 5)
WINDOW = 2  # words averaged together
MAX_PER_CLASS = 1_000  # labelled texts of each class the model is fitted on
MAX_REMEMBERED = 400_000
THRESHOLD = 0.3
FOLDS, HELD_OUT = 4, 2


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word number and hash bucket of each character n-gram of the bracketed, lower-cased words."""
    marked = [f"<{w.lower()}>" for w in words]
    chars = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    owner = np.repeat(np.arange(len(marked)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(chars))  # characters up to the word's end
    found, buckets = [], []
    code = np.zeros(len(chars), np.uint64)
    for n in range(1, min(max(GRAMS), len(chars)) + 1):
        code[: len(chars) - n + 1] = code[: len(chars) - n + 1] * np.uint64(0x100000001B3) + chars[n - 1 :] + np.uint64(1)
        if n in GRAMS:
            at = np.flatnonzero(left >= n)
            mixed = (code[at] ^ np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            found.append(owner[at])
            buckets.append((mixed >> np.uint64(47)).astype(np.int64))
    return np.concatenate(found), np.concatenate(buckets)


@dataclass
class ToxicityModel:
    """Trained scores: each subword's share in the toxic logit, the bias and the calibration."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def word_sums(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Summed subword weights and subword count of each word."""
        owner, bucket = subwords(words)
        return np.bincount(owner, self.weights[bucket], len(words)), np.bincount(owner, minlength=len(words))

    def probability(self, logit: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * logit + self.offset, -50, 50)))


def window_means(sums: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Mean subword weight of the window that begins at each word; windows end where their text ends."""
    last = np.repeat(np.r_[starts[1:], len(sums)], np.diff(np.r_[starts, len(sums)]))
    stop = np.minimum(np.arange(len(sums)) + WINDOW, last)
    a, b = np.r_[0, np.cumsum(sums)], np.r_[0, np.cumsum(counts)]
    begin = np.arange(len(sums))
    return (a[stop] - a[begin]) / np.maximum(b[stop] - b[begin], 1)


def train(texts: Iterable[str | None], toxic: Iterable[int], share: float = 0.5, dim: int = 8, seed: int = 7) -> ToxicityModel:
    """Fit subword vectors and the softmax jointly by gradient descent.

    A label says that a text is toxic, not where. So each round scores all
    windows, takes the highest one of every text, adds random windows of clean
    texts, and learns from those. ``share`` is the share of toxic texts among
    all labelled ones, which the calibration restores. With one class only, or
    no words, the model answers that share for every text.
    """
    pairs = [(t.split(), int(y)) for t, y in zip(texts, toxic) if t and t.split()]
    labels = np.array([y for _, y in pairs], np.int64)
    if len(set(labels.tolist())) < 2:
        share = min(max(float(labels[0]) if len(labels) else 0.0, 1e-3), 1 - 1e-3)
        return ToxicityModel(np.zeros(BUCKETS), 0.0, 1.0, float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    vocabulary: dict[str, int] = {}
    ids = np.array([vocabulary.setdefault(w.lower(), len(vocabulary)) for ws, _ in pairs for w in ws])
    starts = np.r_[0, np.cumsum([len(ws) for ws, _ in pairs])[:-1]]
    owner = np.repeat(np.arange(len(pairs)), np.diff(np.r_[starts, len(ids)]))
    gram_word, gram = subwords(list(vocabulary))
    order = np.argsort(gram_word, kind="stable")
    gram = gram[order]
    gram_count = np.bincount(gram_word, minlength=len(vocabulary))
    gram_start = np.r_[0, np.cumsum(gram_count)]

    vectors = rng.normal(0, 0.1, (BUCKETS, dim))
    softmax = rng.normal(0, 0.1, (dim, 2))
    bias = np.zeros(2)
    speed_v, speed_s = np.full(BUCKETS, 1e-6), np.full((dim, 2), 1e-6)  # sums of squared gradients

    def flat() -> np.ndarray:
        return vectors @ (softmax[:, 1] - softmax[:, 0])

    def scores() -> np.ndarray:
        sums = np.add.reduceat(flat()[gram], gram_start[:-1])
        return window_means(sums[ids], gram_count[ids], starts)

    def learn(windows: np.ndarray, rate: float) -> None:
        for part in np.array_split(rng.permutation(windows), max(1, len(windows) // 256)):
            spread = part[:, None] + np.arange(WINDOW)
            inside = (spread < len(ids)) & (owner[np.minimum(spread, len(ids) - 1)] == owner[part][:, None])
            row, words = np.nonzero(inside)[0], ids[spread[inside]]
            size = gram_count[words]
            at = np.repeat(gram_start[words] - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum())
            rows, grams = np.repeat(row, size), gram[at]
            total = np.bincount(rows, minlength=len(part))[:, None]
            mean = np.add.reduceat(vectors[grams], np.r_[0, np.cumsum(total)[:-1]]) / total
            logit = mean @ softmax + bias
            p = np.exp(logit - logit.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(part)), labels[owner[part]]] -= 1
            back = (p @ softmax.T) / total
            used, place = np.unique(grams, return_inverse=True)
            step = np.stack([np.bincount(place, back[rows, d], len(used)) for d in range(dim)], 1)
            grad = mean.T @ p / len(part)
            speed_v[used] += (step**2).mean(1)
            vectors[used] -= rate * step / np.sqrt(speed_v[used])[:, None]
            speed_s[:] += grad**2
            softmax[:] -= 0.3 * rate * grad / np.sqrt(speed_s)
            bias[:] -= 0.1 * rate * p.mean(0)

    fitted = rng.random(len(pairs)) < 0.8  # the others calibrate
    best_of = lambda s: np.flatnonzero(s == np.maximum.reduceat(s, starts)[owner])
    for turn in range(12):
        value = scores()
        top = best_of(value)
        top = top[np.unique(owner[top], return_index=True)[1]]
        extra = rng.integers(0, len(ids), 6 * len(pairs))
        if turn:  # at first every window carries its text's label; later only clean texts give random ones
            extra = extra[labels[owner[extra]] == 0]
            chosen = np.r_[top, extra]
        else:
            chosen = extra
        learn(chosen[fitted[owner[chosen]]], 0.1)
    rest = ~fitted if len(set(labels[~fitted].tolist())) == 2 else fitted
    top = np.maximum.reduceat(scores(), starts)[rest]
    y = labels[rest]
    weight = np.where(y == 1, share / max(y.mean(), 1e-9), (1 - share) / max(1 - y.mean(), 1e-9))
    slope, offset = calibrate(top, y, weight)
    return ToxicityModel(flat(), float(bias[1] - bias[0]), slope, offset)


def calibrate(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through scores, by damped Newton steps."""
    center, scale = x.mean(), x.std() + 1e-9
    design = np.stack([(x - center) / scale, np.ones(len(x))], 1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (p - y)) + 0.5 * beta * [1, 0]
        curve = (design * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ design + np.diag([0.5, 1e-6])
        beta -= np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(beta[0] / scale), float(beta[1] - beta[0] * center / scale)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = MAX_PER_CLASS) -> ToxicityModel:
    """Train on the texts of labelled rows, at most ``most`` of each class.

    ``docs`` has doc_id and text; ``labels`` has doc_id and toxic (0 or 1, NULL
    for unknown). Labels without a text, and NULL ids, are not used.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")
    rows = sorted(texts.toLocalIterator(), key=lambda r: (r["doc_id"], r["text"] or ""))
    return train([r["text"] for r in rows], [r["toxic"] for r in rows], min(max(share, 0.01), 0.99))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD, keep_text: bool = False) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from the threshold on) for each whole ``text``.

    The other columns pass through; the text only does with ``keep_text``. NULL texts and texts
    without a word get the score of a window without any evidence, capped below
    the threshold. Columns already named score or predicted are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS numbers: one megabyte

    def make():
        model, index = shared.value, {}
        sums, counts = np.zeros(0), np.zeros(0, np.int64)
        nothing = min(float(model.probability(np.zeros(1))[0]), threshold / 2)

        def work(texts):
            nonlocal sums, counts
            split = [t.split() if t else [] for t in texts]
            new = list({w for words in split for w in words if w not in index})
            if len(index) + len(new) > MAX_REMEMBERED:
                index.clear()
                sums, counts = np.zeros(0), np.zeros(0, np.int64)
                new = list({w for words in split for w in words})
            if new:
                index.update(zip(new, range(len(index), len(index) + len(new))))
                more = model.word_sums(new)
                sums, counts = np.r_[sums, more[0]], np.r_[counts, more[1]]
            score = np.full(len(texts), nothing)
            for k, words in enumerate(split):
                if words:
                    ids = np.fromiter(map(index.__getitem__, words), np.int64, len(words))
                    means = window_means(sums[ids], counts[ids], np.zeros(1, np.int64))
                    score[k] = model.probability(means.max())
            return {"score": score, "predicted": (score >= threshold).astype(np.int32)}

        return work

    return map_texts(docs.drop("score", "predicted"), make, {"score": "double", "predicted": "int"}, keep_text=keep_text)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(id_bucket(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    model = fit_toxicity(docs, labels)
    scored = score_toxicity(docs.withColumn("held_out", held_out), model)
    return scored.select("doc_id", "held_out", "score", "predicted")
