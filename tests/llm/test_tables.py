"""Operators that compare, group or mix the rows of a whole table."""

import numpy as np
import pandas as pd
import pytest

from cleanlens.llm import components, embeddings, lines, mixing, near_duplicates, urls, vector_graph
from cleanlens.llm.components import connected_components
from cleanlens.llm.vector_graph import neighbours_in_range


def roots(n, links):
    parent = list(range(n))
    for a, b in links:
        x, y = (min(parent[a], parent[b]), max(parent[a], parent[b]))
        parent = [x if p == y else p for p in parent]
    return parent


def test_components_of_chains_stars_and_loops(spark):
    chain = [(k, k + 1) for k in range(60)]
    star = [(100, k) for k in range(101, 140)] + [(100, 100), (120, 121), (120, 121), (None, 5)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(61)} | {k: 100 for k in range(100, 140)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("few", [0, 50, 500_000])
def test_components_do_not_depend_on_how_many_links_one_task_settles(spark, monkeypatch, few):
    monkeypatch.setattr(components, "FEW", few)
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 140)] + [(139, 200), (None, 5)]
    table = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r["id"]: r["component"] for r in table.collect()} == {k: 0 for k in range(61)} | {k: 100 for k in [*range(100, 140), 200]}
    shuffles = table._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert few < 500_000 or shuffles == 0


@pytest.fixture(scope="module")
def varied_texts():
    """Invented groups of copies with ever more changed words, and single texts."""
    rng = np.random.default_rng(3)
    texts = []
    for size in (1, 1, 5, 40, 250):
        base = [f"w{x}" for x in rng.integers(0, 10**6, 60)]
        for _ in range(size):
            copy = list(base)
            for at in rng.integers(0, 60, rng.integers(0, 4)):
                copy[at] = f"v{rng.integers(0, 10**6)}"
            texts.append(" ".join(copy))
    return texts + [None, "", "two words", "TWO words", " ", texts[3]]


def test_near_duplicates_equal_all_pairs(spark, varied_texts):
    n = len(varied_texts)
    sets = []
    for text in varied_texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    links = [(a, b) for a in range(n) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = roots(n, links)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(varied_texts)], "doc_id long, text string, component_id long")
    rows = near_duplicates.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(want))
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) and r["n_shingles"] == len(sets[r["doc_id"]]) for r in rows)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_sketches_that_differ_in_every_sixth_coordinate_share_a_band():
    one = np.arange(near_duplicates.BINS, dtype=np.uint64)
    other = np.where(one % 6 == 5, one + np.uint64(1_000), one)
    assert set(near_duplicates.band_keys(one)) & set(near_duplicates.band_keys(other))


def test_similar_lines_keep_their_first_copy(spark):
    line = "A sentence of some length that many pages repeat word by word, again and again."
    texts = [f"{line}\nfirst own line of text", f"second own text here\n{line[:-1]}!\n\nshort", None, "", "short", f"{line}\n{line}"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, line long")
    kept = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(docs).collect()}
    assert kept == {0: texts[0], 1: "second own text here\n\nshort", 2: None, 3: "", 4: "", 5: ""}
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_with_one_other_character_inside_are_similar(spark):
    # Invented lines with a character changed, missing or added in the middle or at either end.
    texts = ["a line of few words", "a line if few words", "a lineof few words", "a line of few wordss", "b line of few words"]
    texts += ["a lime if few words!!", "b lime or few words", "too short", "too shirt", "too short", " ", " "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(docs).collect()}
    assert kept == dict(enumerate(texts)) | dict.fromkeys([1, 2, 3, 4, 9], "")


def test_lines_one_character_apart_share_a_third_and_strangers_do_not(spark):
    rng = np.random.default_rng(3)
    make = lambda n: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), n))
    rows = []
    for size in [*range(17, 99)] * 3:
        base, places = make(size), rng.integers(0, size + 1, 2)
        # Invented pairs: a character more in one line or, at any two places, in both.
        both = [base[:at] + letter + base[at:] for at, letter in zip(places, "#+")]
        rows += [(len(rows), both[0]), (len(rows) + 1, both[1] if size % 4 else base)]
    strangers = [(10_000 + k, make(60)) for k in range(50)]
    table = spark.createDataFrame(rows + strangers, "id long, line string").select("id", lines.F.encode("line", "UTF-16BE").alias("data"))
    assert sorted(r["id"] for r in lines.sharing_a_third(table).collect()) == [k for k, _ in rows]


def test_lines_that_meet_in_many_bands_are_compared_once(spark):
    rows = [(band, line) for band in range(8) for line in (1, 2)] + [(8, 1), (8, 2), (8, 3), (9, 3)]
    found = {r["band"] for r in lines.different_buckets(spark.createDataFrame(rows, "band long, id long")).collect()}
    assert found == {0, 8}


def test_lines_already_compared_with_the_head_of_their_bucket_are_not_compared_again(spark, monkeypatch):
    # Invented lines, none like another: two share a bucket, and three share one.
    rows = [(k, chr(97 + k) * 5 + "".join(chr(97 + (k * i * i + i) % 26) for i in range(60))) for k in range(1, 6)]
    table = spark.createDataFrame(rows, "id long, line string")
    same = table.select("id", *[(lines.F.col("id") > 2).cast("long").alias(f"m{k}") for k in range(len(lines.ORDERS))])
    left = []
    monkeypatch.setattr(lines, "line_signatures", lambda _: same)
    monkeypatch.setattr(lines, "links_across", lambda members, *_: left.extend(members.collect()) or spark.createDataFrame([], "a long, b long"))
    assert lines.similar_lines(table).count() == 0
    assert sorted(sum(r["band"] == band for r in left) for band in {r["band"] for r in left}) == [1, 2]


def test_similar_lines_meet_in_a_bucket_whose_lowest_line_is_like_none_of_them(spark, monkeypatch):
    monkeypatch.setattr(lines, "BLOCK", 4)
    rng = np.random.default_rng(8)
    make = lambda n: "".join(rng.choice(list("abcdefghij klmnop"), n))
    one, two = make(150), make(150)
    # Invented lines: 12 variants of one, 5 of another, and a stranger with the lowest id.
    variants = [(k, one + make(4)) for k in range(10, 22)] + [(k, two + make(4)) for k in range(30, 35)]
    table = spark.createDataFrame([(1, make(150)), *variants], "id long, line string")
    same = table.select("id", *[lines.F.lit(0).alias(f"m{k}") for k in range(len(lines.ORDERS))])
    monkeypatch.setattr(lines, "line_signatures", lambda _: same)
    found = {r["id"]: r["component"] for r in connected_components(lines.similar_lines(table)).collect()}
    assert found == {k: 10 for k in range(10, 22)} | {k: 30 for k in range(30, 35)}


def plain_targets(sizes):
    weights = {s: (1, 2, 3)[k % 3] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, left, open_ = {}, float(sum(sizes.values())), set(sizes)
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if 3 * sizes[s] <= level * weights[s]}
        if not full:
            return target | {s: level * weights[s] for s in open_}
        target |= {s: 3 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        open_ -= full
    return target


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(4)
    sources = ["a", "b", "c", "d", None]
    rows = [(i, "w " * int(rng.integers(0, 30)), sources[min(4, int(rng.exponential(0.8)))], 0) for i in range(3_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    sizes = {s: sum(len(t.split()) for _, t, x, _ in rows if x == s) for s in sources}
    want, taken = plain_targets(sizes), dict.fromkeys(sources, 0)
    plan = mixing.mixing_plan(docs).collect()
    for r in plan:
        source = rows[r["doc_id"]][2]
        taken[source] += r["taken"]
        assert abs(r["target"] - want[source]) < 1e-6 * want[source] + 1e-6 and r["taken"] <= 3 * r["size"]
    assert all(abs(taken[s] - want[s]) <= 30 for s in sources)
    assert sorted(map(tuple, mixing.mixing_plan(docs.repartition(7)).collect())) == sorted(map(tuple, plan))
    assert mixing.mix_documents(docs).count() == sum(r["times"] for r in plan)
    assert mixing.mixing_plan(docs.limit(0)).count() == 0


def test_url_rules_and_parts(spark):
    want = {
        "http://A.Example.ORG/es/1?q": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://x.org": ("x.org", "", None, "allow"),
        "https://notcom/de/1": ("notcom", "/de/1", None, "allow"),
        "ftp://b.com/fr/#x": ("b.com", "/fr/", "com/fr/", "allow"),
        "b.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(want)], "page_id long, url string, host string")
    found = urls.filter_urls(pages).orderBy("page_id").collect()
    assert [tuple(r)[1:5] for r in found] == list(want.values())


def test_url_templates_reject_what_their_labelled_pages_reject(spark):
    rule = urls.Rule("block", "shop.net", "/buy/1")
    links = [f"http://shop.net/buy/{k}" for k in range(1000, 3000)] + [f"http://news.net/read/{k}" for k in range(2000, 3000)]
    pages = spark.createDataFrame(list(enumerate(links)), "page_id long, url string")
    found = {r["page_id"]: r for r in urls.filter_urls(pages, (rule, urls.Rule("block", "shop.net", "/buy/20"))).collect()}
    assert found[1500]["rule"] is None and found[1500]["verdict"] == "block" and found[2500]["verdict"] == "allow"


def test_vector_search_recall(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(600, 32))
    x = np.concatenate([base, base[:200] + 0.02 * rng.normal(size=(200, 32)), base[:1] + 0.01 * rng.normal(size=(150, 32)), base[5:6]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    i, j = neighbours_in_range(x, 0.98)
    near = x @ x.T >= 0.98
    assert near[i, j].all() and len(i) >= 0.95 * (near.sum() - len(x))


@pytest.mark.parametrize("copies", [10, 900])
def test_vector_search_notices_that_it_finds_only_the_queries(monkeypatch, copies):
    monkeypatch.setattr(vector_graph, "range_search", lambda x, lists, medoids, queries, *_: queries * len(x) + queries)
    base = np.random.default_rng(7).normal(size=(1_000, 32))
    x = np.concatenate([base, base[:copies]])
    i, j = neighbours_in_range(x / np.linalg.norm(x, axis=1, keepdims=True), 0.98)
    assert sorted(zip(i, j)) == sorted([(k, 1_000 + k) for k in range(copies)] + [(1_000 + k, k) for k in range(copies)])


def test_vectors_link_across_all_regions(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "REGION", 60)
    x = np.random.default_rng(9).normal(size=(600, 3))
    table = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    want = (x @ x.T >= 0.98).sum(1) - 1
    found = {r["vec_id"]: r["n_links"] for r in embeddings.similar_vectors(table).collect()}
    assert found == dict(enumerate(want.tolist()))


def test_vectors_that_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, 0.0], 1), (1, [2.0, 0.01], 1), (2, [1.0, 0.0], 2), (3, [1.0, 0.0], None), (4, None, 1), (5, [0.0, 0.0], 1),
        (6, [nan, 1.0], 1), (7, [inf, 0.0], 1), (8, [1.0, None], 1), (9, [1.0, 0.0, 0.0], 1), (None, [1.0, 0.0], 1), (10, [], 1),
    ]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embeddings.similar_vectors(table).collect()}
    assert found == {k: (0, k) for k in [*range(2, 11), None]} | {0: (1, 0), 1: (1, 0)}
    assert embeddings.similar_vectors(table.limit(0)).count() == 0


def test_many_pairs_just_out_of_range_are_no_links():
    # Two blocks of a region, 250,000 pairs, whose cosines are a little below the limit.
    one, other = np.array([1.0, 0.0]), np.array([np.cos(np.arccos(0.98) + 1e-12), np.sin(np.arccos(0.98) + 1e-12)])
    rows = [{"vec_id": k, "embedding": one if k < 500 else other, "asking": k < 500, "indexed": k >= 500, "regions": [0]} for k in range(1000)]
    assert embeddings.search_block(pd.DataFrame(rows), 0.98).empty


def test_lines_equal_a_comparison_of_all_pairs(spark):
    """At least 90 % of the links of a plain comparison, and no other, in groups that no single line is similar to."""
    rng = np.random.default_rng(12)
    letters = list("abcdefghijklmnopqrstuvwxyz      ")
    made = []
    for size in [1] * 60 + [2] * 40 + [30, 120]:
        base = "".join(rng.choice(letters, 150))
        for _ in range(size):
            at = int(rng.integers(0, 140))
            made.append(base[:at] + "".join(rng.choice(letters, 3)) + base[at + 3 :])
            base = made[-1] if size < 100 and rng.random() < 0.3 else base  # chains drift away from their first line
    lines_table = spark.createDataFrame(list(enumerate(made)), "id long, line string")
    sets = [{line[k : k + lines.WIDTH] for k in range(len(line) - lines.WIDTH + 1)} for line in made]
    true = [(a, b) for a in range(len(made)) for b in range(a) if len(sets[a] & sets[b]) >= lines.SIMILARITY * len(sets[a] | sets[b])]
    found = {r["id"]: r["component"] for r in connected_components(lines.similar_lines(lines_table)).collect()}
    want = roots(len(made), true)
    assert all(want[i] == want[component] for i, component in found.items())
    assert np.mean([found.get(a, a) == found.get(b, b) for a, b in true]) >= 0.9
