"""URL templates against a plain tree, and paths of any depth."""

import math
from collections import defaultdict

import numpy as np
import pytest

from cleanlens.llm import urls

RULE = (urls.Rule("block", "shop.net", "/a/b/c/d/bad"), urls.Rule("allow", "shop.net", "/a/b/c/d/good"), urls.Rule("block", "mixed.net", "/x/1"), urls.Rule("allow", "mixed.net", "/x"))


def plain_purities(links):
    """Purity of each link, from a tree of dictionaries."""
    labelled = {"block": (1, 1), "allow": (0, 1), None: (0, 0)}
    rows = []
    for link in links:
        host, _, path = link.removeprefix("http://").partition("/")
        fits = [r for r in RULE if r.host == host and f"/{path}".startswith(r.path)]
        rows.append((host, path.split("/"), labelled[max(fits, key=lambda r: len(r.path)).verdict if fits else None]))
    chains = [[(host,)] for host, _, _ in rows]
    for level in range(max(len(s) for _, s, _ in rows)):
        values = defaultdict(list)
        for (_, segments, _), chain in zip(rows, chains):
            if len(segments) > level:
                values[chain[-1]].append(segments[level])
        for (_, segments, _), chain in zip(rows, chains):
            if len(segments) > level:
                seen = values[chain[-1]]
                varied = len(set(seen)) > urls.FEW_VALUES and len(set(seen)) > urls.VARIETY * len(seen)
                chain.append((*chain[-1], None if varied else segments[level]))
    counts = defaultdict(lambda: np.zeros(2))
    for (_, _, label), chain in zip(rows, chains):
        for node in chain:
            counts[node] += label
    overall = sum(r[2][0] for r in rows) / sum(r[2][1] for r in rows)
    found = []
    for chain in chains:
        k, n = counts[chain[0]]
        for node in chain[1:]:
            own_k, own_n = counts[node]
            if n and own_n and abs(own_k / own_n - k / n) > urls.SIMILAR * math.sqrt(k / n * (1 - k / n) / own_n):
                k, n = own_k, own_n
        found.append((k + urls.SMOOTHING * overall) / (n + urls.SMOOTHING) if n else None)
    return found


def test_purities_equal_those_of_a_plain_tree(spark):
    rng = np.random.default_rng(4)
    links = [f"http://shop.net/a/b/c/d/{kind}{k % 3}/{k}" for k in range(120) for kind in ("bad", "good", "other")]
    links += [f"http://mixed.net/x/{rng.integers(1, 60)}/{rng.integers(0, 4)}" for _ in range(300)]
    links += [f"http://mixed.net/y/{k}/page" for k in range(30)] + ["http://few.net/1", "http://few.net/1/2"] + ["http://mixed.net/x/11/1"] * 40
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(links)], "page_id long, url string, node string")
    rows = {r["page_id"]: r for r in urls.filter_urls(pages, RULE).collect()}
    want = plain_purities(links)
    assert len(rows) == len(links)
    assert all(rows[k]["purity"] == (None if p is None else pytest.approx(p)) for k, p in enumerate(want))
    assert all(0 <= p <= 1 for p in want if p is not None) and any(p and p > urls.REJECTED for p in want)


def test_a_quarter_of_blocked_pages_rejects_no_template(spark):
    links = [f"http://mixed.net/x/{'1' if k < 10 else '2'}{k}" for k in range(40)] + ["http://mixed.net/new"]
    pages = spark.createDataFrame(list(enumerate(links)), "page_id long, url string")
    row = urls.filter_urls(pages, RULE).where("page_id = 40").first()
    assert row["verdict"] == "allow" and row["purity"] == pytest.approx(0.25)


def test_very_long_paths_repeated_rows_and_an_empty_table(spark):
    links = ["http://deep.net" + "/a" * 3000, None, "http://deep.net/" + "b" * 100_000] * 20
    pages = spark.createDataFrame(list(enumerate(links)), "page_id long, url string")
    assert {r["verdict"] for r in urls.filter_urls(pages).collect()} == {"allow"}
    assert urls.filter_urls(pages.limit(0)).count() == 0
