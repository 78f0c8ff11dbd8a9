"""Operators that judge or encode one text at a time."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest

from pyspark.sql import functions as F

from cleanlens.llm import bpe, language, quality, secrets, toxicity
from cleanlens.llm.common import without_lines

# Made up for these tests: no NULL, empty, odd or repeated text is real.
ODD_TEXTS = [None, "", " \n\t", "a", "Word " * 5_000, "ΑΣ ΟΔΟΣ İ ß é", "x<|endoftext|>y", "\x1c\x85 　z", "same text", "same text"]


def table(spark, texts, extra=""):
    rows = [(i, t, "en", None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score long")


def test_encoding_equals_the_tokenizer_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    rng = np.random.default_rng(0)
    letters = list("aeiouthsngr'0123 \t\n\x1c\x85ΣσÉé̀ñ$#<|>İK한ã")
    texts = ODD_TEXTS + ["".join(rng.choice(letters, rng.integers(1, 60))) for _ in range(500)]
    definition = bpe.tokenizer_definition()
    full = {r["doc_id"]: r for r in bpe.encode_documents(table(spark, texts), definition).collect()}
    short = {r["doc_id"]: r for r in bpe.encode_documents(table(spark, texts), definition, digests=True).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert full[i]["ids"] == ids and short[i]["n_tokens"] == len(ids)
        assert full[i]["decoded"] == library.decode(ids, skip_special_tokens=False)
        assert short[i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_words_are_merged_once_whatever_stands_around_them(monkeypatch):
    encoder, merged = bpe.PairIndexEncoder(bpe.tokenizer_definition()), []
    merge = encoder.merge
    monkeypatch.setattr(encoder, "merge", lambda words: merged.extend(words) or merge(words))
    first, second, third = (encoder.encode([text])[0][0] for text in ("winter nights", "Winter, (nights)", "winter , ( nights )"))
    assert sorted(merged) == [b"(", b")", b",", b"nights", b"winter"]
    assert second == third and first[:4] == second[:4]


def test_toxicity_finds_misspelt_words_it_never_saw(spark):
    rng = np.random.default_rng(1)
    clean = ["".join(rng.choice(list("aeioumnrst"), rng.integers(3, 8))) for _ in range(400)]
    make = lambda bad: " ".join([*rng.choice(clean, 40), *bad])
    texts = [make([]) for _ in range(300)] + [make([f"blorgface{rng.choice(list('xyzqw'))}"]) for _ in range(300)]
    model = toxicity.train(texts, [0] * 300 + [1] * 300)
    tried = [make([]), make(["blorgfacekk"]), make(["BLORGFACE!"])] + ODD_TEXTS
    rows = toxicity.score_toxicity(table(spark, tried), model).orderBy("doc_id").collect()
    assert [r["predicted"] for r in rows] == [0, 1, 1] + [0] * len(ODD_TEXTS)
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert toxicity.score_toxicity(table(spark, []), model).count() == 0


def test_scored_texts_can_be_kept_without_a_second_copy(spark):
    docs = table(spark, ODD_TEXTS)
    model = toxicity.train([], [])
    kept = toxicity.score_toxicity(docs, model, keep_text=True).orderBy("doc_id").collect()
    assert [r["text"] for r in kept] == ODD_TEXTS and all(0 <= r["score"] <= 1 for r in kept)
    assert "text" not in toxicity.score_toxicity(docs, model).columns


def test_toxicity_with_one_class_or_no_labels_flags_nothing():
    for texts, labels in ([], []), (["a b", "c"], [0, 0]):
        assert toxicity.train(texts, labels).probability(np.zeros(1))[0] < toxicity.THRESHOLD


def test_a_rare_language_keeps_its_model_beside_a_common_one(spark):
    # Made-up words; the common language has far more different n-grams than the models may keep.
    rng = np.random.default_rng(9)
    text = lambda letters: " ".join("".join(rng.choice(list(letters), 6)) for _ in range(60))
    rows = [(k, text("abcdefghijklmnop"), "common") for k in range(400)] + [(k, text("jklmnopqrs"), "rare") for k in range(400, 404)]
    models = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most=6_000)
    assert 4_000 < len(models.grams) < 6_600
    tried = [text("jklmnopqrs") for _ in range(50)] + [text("abcdefghijklmnop") for _ in range(50)]
    found = language.identify_languages(table(spark, tried), models).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["rare"] * 50 + ["common"] * 50


def test_language_models_are_probabilities_and_tell_languages_apart(spark):
    texts = ["the weather is good and the sun is out there"] * 20 + ["das wetter ist schön und die sonne scheint"] * 20
    rows = [(i, t, "en" if i < 20 else "de", i) for i, t in enumerate(texts)] + [(98, None, "en", 0), (99, "the", None, 0)]
    models = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, score long"))
    after = np.array([(ord("t") << 48) + (ord("h") << 32) + (ord("e") << 16) + c for c in range(1 << 16)], np.uint64)
    assert abs(models.models[0].probability(after).sum() - 1) < 1e-9
    tried = ["there is the sun", "die sonne ist da", None, "", "12 !?", "𝐀"]
    found = language.identify_languages(table(spark, tried), models).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found][:5] == ["en", "de", "und", "und", "und"] and found[5]["lang_pred"] != "und"
    assert language.fit_languages(table(spark, [])) is None
    assert language.identify_languages(table(spark, tried), None).where("lang_pred = 'und'").count() == len(tried)


def plain_quality(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {k + d for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for d in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


def test_quality_counts_equal_a_plain_version(spark):
    rng = np.random.default_rng(2)
    texts = ODD_TEXTS + [" ".join(rng.choice(["a", "b", "c\n", "d#", "é "], rng.integers(1, 80))) for _ in range(100)]
    rows = quality.judge_quality(table(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        counts = plain_quality(texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts
        assert r["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])


def test_documents_made_of_shared_lines_are_rejected_and_copies_are_not(spark):
    words = lambda k, n: " ".join(f"w{k}x{chr(97 + i % 26)}{i}q{'z' * (i % 7)}" for i in range(n))
    letters = lambda k: "".join(chr(97 + int(d)) for d in str(k))
    shared = "this line stands on every page " + " ".join(letters(i) for i in range(100, 160))
    texts = [shared + "\nown " + letters(k) for k in range(40)] + [" ".join(letters(i) for i in range(1000, 1080))] * 40
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_quality(table(spark, texts)).collect()}
    assert not any(kept[i] for i in range(40)) and all(kept[i] for i in range(40, 80))


def test_shared_lines_are_boilerplate_in_a_host_of_any_size(spark):
    letters = lambda k: "".join(chr(97 + int(d)) for d in str(k))
    own = [" ".join(letters(100 * k + i) for i in range(60)) for k in range(100, 3_100)]
    texts = [f"{text}\nRead  more here\nend {letters(k)}" if k < 25 else text for k, text in enumerate(own)]
    found = {r["doc_id"]: r for r in quality.judge_quality(table(spark, texts)).collect()}
    assert all(found[k]["own_text"] == (f"{own[k]}\nend {letters(k)}" if k < 25 else own[k]) for k in range(3_000))
    assert all(found[k]["n_boilerplate"] == (3 if k < 25 else 0) for k in range(3_000))


def test_secret_patterns_and_guess_costs(spark):
    # All credentials here are invented.
    ranks = {"dragon": 5, "summer": 9, "monkey": 12}
    assert secrets.guess_cost("summer2024", ranks) < secrets.guess_cost("xK9#pQ2$vL", ranks)
    assert secrets.guess_cost("qwertyuiop", ranks) < 4 and secrets.guess_cost("aaaaaaaaaa", ranks) < 4
    texts = ["password: abcdefghijkl token=short x", "é AKIA" + "A" * 14 + " 0123456789abcdef", "pwd=xK9#pQ2$vL! pwd=summer2024", None, ""]
    rows = secrets.scan_secrets(table(spark, texts), ranks).orderBy("doc_id").collect()
    spans = [[(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in rows]
    assert spans[0] == [("assign", 0, 22)] and spans[1] == [("access", 2, 20), ("hex", 21, 37)]
    assert [k for k, *_ in spans[2]] == ["guess"] and spans[3] == spans[4] == []


def test_lines_are_dropped_by_place_in_long_texts_too(spark):
    long = "\n".join(f"line {i}" for i in range(200_000))
    rows = [(long, list(range(199_999))), ("a\n\nb\na", [0]), ("a", [0]), ("a\nb", None), (None, [1])]
    table = spark.createDataFrame(rows, "text string, places array<int>")
    found = [r[0] for r in table.select(without_lines(F.col("text"), F.col("places"))).collect()]
    assert found == ["line 199999", "\nb\na", "", "a\nb", None]
