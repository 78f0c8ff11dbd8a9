"""Byte-pair encoding of whole texts with a published word-end vocabulary, and decoding.

Texts are split at white space. The distinct chunks of a batch are encoded
together: an index lists, for every adjacent pair of symbols that has a merge
rule, all its positions. Rules are applied in ascending rank, each to all of its
positions at once, and only the lists of neighbouring pairs are updated.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanlens.llm.common import map_texts, read_table

TOKENIZER_FILE = "word_bpe_49k.json"
# Unicode white space. str.split() also splits at the four separators \x1c to \x1f, which are not.
SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
CHUNK = regex.compile(f"[^{SPACES}]+")
SEPARATORS = regex.compile("[\\x1c-\\x1f]")
# How the vocabulary splits a chunk before merging.
PIECE = regex.compile(f"'s|'t|'re|'ve|'m|'ll|'d|\\p{{L}}+|\\p{{N}}|[^{SPACES}\\p{{L}}\\p{{N}}]+")
WORD_END = "</w>"
MAX_REMEMBERED = 500_000  # chunks kept between batches; then the memory is emptied, which changes no result


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class PairIndexEncoder:
    """Encodes lists of texts with the vocabulary and merge rules of a tokenizer file's content."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        vocab = model["model"]["vocab"]
        rules = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.tokens = {i: t for t, i in chain(vocab.items(), self.special.items())}
        self.size = max(self.tokens) + 1
        self.rules = [(vocab[a], vocab[b], vocab[a + b]) for a, b in rules]
        self.ranks: dict[int, int] = {}
        for rank, (a, b, _) in enumerate(self.rules):
            self.ranks.setdefault(a * self.size + b, rank)
        self.keys = np.array(sorted(self.ranks), np.int64)
        self.key_ranks = np.array([self.ranks[k] for k in self.keys.tolist()], np.int64)
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.last = np.array([vocab[s + WORD_END] for s in symbols], np.int64)
        self.id_bytes = {i: i.to_bytes(4, "little") for i in self.tokens}
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}  # ids of each chunk, and its tokens
        self.known_tokens: dict[str, str] = {}
        self.word_ids: dict[str, bytes] = {}  # the same of each word, which chunks with other punctuation or case share
        self.word_tokens: dict[str, str] = {}

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of each word, given as UTF-8 bytes."""
        if not words:
            return []
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words])
        first = self.inner[data]
        first[ends - 1] = self.last[data[ends - 1]]
        n, size, rank_of = len(data), self.size, self.ranks.get
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[ends - 1], before[np.r_[0, ends[:-1]]] = -1, -1
        pairs = first[:-1] * size + first[1:]
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        has = np.flatnonzero((self.keys[at] == pairs) & (after[:-1] >= 0))
        found = self.key_ranks[at[has]]
        order = np.argsort(found, kind="stable")
        cuts = np.flatnonzero(np.diff(found[order])) + 1
        places = {int(found[p[0]]): has[p].tolist() for p in np.split(order, cuts) if len(p)}
        symbols, after, before = first.tolist(), after.tolist(), before.tolist()
        bounds = [0, *ends.tolist()]
        active = list(places)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            where = places.pop(rank, None)
            if where is None:
                continue
            where.sort()
            left, right, joined = self.rules[rank]
            for done, i in enumerate(where, 1):
                j = after[i]
                if symbols[i] != left or j < 0 or symbols[j] != right:
                    continue  # an overlapping merge took one of the two
                symbols[i], symbols[j] = joined, -1
                after[i] = k = after[j]
                lowest = rank
                if k >= 0:
                    before[k] = i
                    if (new := rank_of(joined * size + symbols[k])) is not None:
                        if new in places:
                            places[new].append(i)
                        else:
                            places[new] = [i]
                            heapq.heappush(active, new)
                            if new < lowest:
                                lowest = new
                if (h := before[i]) >= 0 and (new := rank_of(symbols[h] * size + joined)) is not None:
                    if new in places:
                        places[new].append(h)
                    else:
                        places[new] = [h]
                        heapq.heappush(active, new)
                        if new < lowest:
                            lowest = new
                if lowest < rank and done < len(where):  # a lower rank became active and goes first
                    places.setdefault(rank, []).extend(where[done:])
                    heapq.heappush(active, rank)
                    break
        return [[s for s in symbols[a:b] if s >= 0] for a, b in zip(bounds, bounds[1:])]

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks not seen before and remember their ids and tokens."""
        pieces: dict[str, list[str]] = {}
        for chunk in chunks:
            if chunk.isascii():
                plain = chunk.lower()
                pieces[chunk] = [plain] if plain.isalpha() else PIECE.findall(plain)
            else:  # the lower case of a capital sigma does not depend on its place here
                pieces[chunk] = PIECE.findall(unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower())
        words = list(set(chain.from_iterable(pieces.values())).difference(self.word_ids))
        id_bytes, tokens = self.id_bytes.__getitem__, self.tokens.__getitem__
        for word, ids in zip(words, self.merge([w.encode("utf-8", "surrogatepass") for w in words])):
            self.word_ids[word], self.word_tokens[word] = b"".join(map(id_bytes, ids)), " ".join(map(tokens, ids))
        ids_of, tokens_of = self.word_ids.__getitem__, self.word_tokens.__getitem__
        for chunk, parts in pieces.items():
            if len(parts) == 1:
                self.known[chunk], self.known_tokens[chunk] = ids_of(parts[0]), tokens_of(parts[0])
            else:
                self.known[chunk], self.known_tokens[chunk] = b"".join(map(ids_of, parts)), " ".join(map(tokens_of, parts))

    def chunks(self, text: str) -> list[str]:
        return CHUNK.findall(text) if SEPARATORS.search(text) else text.split()

    def encode(self, texts: list[str | None], remembered: int = MAX_REMEMBERED) -> list[tuple[bytes, str]]:
        """Ids as little-endian 32-bit integers, and the decoded text, of each text."""
        split = []  # per text: lists of chunks, with the ids of special tokens between them
        for text in texts:
            parts = self.splitter.split(text) if text and "<|" in text and self.splitter else [text or ""]
            split.append([self.special[p] if k % 2 else self.chunks(p) for k, p in enumerate(parts)])
        seen: set[str] = set()
        for part in chain.from_iterable(split):
            if isinstance(part, list):
                seen.update(part)
        new = seen.difference(self.known)
        if len(self.known) + len(new) > remembered:
            for memory in (self.known, self.known_tokens, self.word_ids, self.word_tokens):
                memory.clear()
            new = seen
        self.learn(new)
        out, ids_of, tokens_of = [], self.known.__getitem__, self.known_tokens.__getitem__
        for parts in split:
            ids, tokens = [], []
            for part in parts:
                if isinstance(part, int):
                    ids.append(self.id_bytes[part])
                    tokens.append(self.tokens[part])
                elif part:
                    ids += map(ids_of, part)
                    tokens += map(tokens_of, part)
            out.append((b"".join(ids), " ".join(tokens)))
        return out


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> PairIndexEncoder:
    """The encoder of this Python worker; the next task of the worker finds its chunks encoded."""
    return PairIndexEncoder(definition)


def tokenizer_definition(folder: str | None = None) -> str:
    """Content of the vocabulary file in a folder, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, definition: str, digests: bool = False, remembered: int = MAX_REMEMBERED) -> DataFrame:
    """Encode and decode the ``text`` of each row; the other columns pass through.

    Adds ``n_tokens`` and either ``ids`` (array of ids) and ``decoded`` or, with
    ``digests``, only their SHA-256. A NULL text counts as empty: no tokens and
    an empty decoded text. Each row is encoded on its own account, so repeated
    rows and repeated ids give repeated results. Input columns named like a new
    one are replaced. Each Python worker remembers up to ``remembered`` chunks, which
    changes its memory and speed only.
    """
    added = {"n_tokens": "long"} | (
        {"ids_sha256": "string", "decoded_sha256": "string"} if digests else {"ids": "array<int>", "decoded": "string"}
    )

    def make():
        encoder = encoder_for(definition)

        def work(texts):
            done = encoder.encode(texts, remembered)
            out = {"n_tokens": [len(ids) // 4 for ids, _ in done]}
            if digests:
                out["ids_sha256"] = [hashlib.sha256(ids).hexdigest() for ids, _ in done]
                out["decoded_sha256"] = [hashlib.sha256(t.encode()).hexdigest() for _, t in done]
            else:
                out["ids"] = [np.frombuffer(ids, "<i4") for ids, _ in done]
                out["decoded"] = [t for _, t in done]
            return out

        return work

    return map_texts(docs.drop(*added), make, added)


def encode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.col("text"))
    return encode_documents(docs, tokenizer_definition(), digests=True)
