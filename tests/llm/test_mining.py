"""Phrases, hard negatives and url verdicts against brute force, on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablewright.llm import negatives, phrases, urls

TEXTS_SCHEMA = "text string, lang string, phrase string, a int"  # the last two clash with result names


@pytest.fixture(scope="module")
def texts() -> list[tuple[str | None, str | None]]:
    rng = random.Random(4)
    out: list[tuple[str | None, str | None]] = [(None, "en"), ("", "en"), (" \t ", None), ("one", None), ("New York " * 2000, "en")]
    parts = ["new york", "New York city", "São  paulo", "a", "b", "the", "c\td", "b a", "x\u00a0y"]
    for _ in range(200):
        lang = rng.choice(["en", "pt", None])
        out.append((rng.choice([" ", ", ", "\n"]).join(rng.choices(parts, k=rng.randint(0, 12))) + rng.choice(["", " ", "!?"]), lang))
    return [*out, out[-1]]


def brute_collocations(texts, most: int, least: int, top: int) -> list[tuple]:
    f = defaultdict(Counter)
    for text, lang in texts:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            f[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, most + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        n = sum(c for p, c in counts.items() if len(p) == 1)
        found = []
        for p, a in counts.items():
            if len(p) < 2 or a < least:
                continue
            if any(
                len(q) > len(p) and c >= least and 100 * c >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q)))
                for q, c in counts.items()
            ):
                continue
            score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("marks", [1 << 16, 64])
def test_collocations(spark, texts, marks):
    docs = spark.createDataFrame([(*t, "clash", 1) for t in texts], TEXTS_SCHEMA).repartition(3)
    found = phrases.collocations(docs, min_count=5, top=20, marks=marks)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == brute_collocations(texts, 4, 5, 20)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_counts_beyond_64_bits_of_product(spark):
    """Scores are taken with exact arithmetic, however large the counts."""
    a, both = 3 * 10**15 + 1, 7 * 10**15
    expr = f"CAST({phrases.SCALE} * CAST({a} AS DECIMAL(20, 0)) DIV (CAST({both} AS DECIMAL(20, 0)) + 0) AS BIGINT)"
    assert spark.sql(f"SELECT {expr}").first()[0] == phrases.SCALE * a // both


@pytest.mark.parametrize("shape", [(1, 1, 1), (5, 7, 3), (70, 33, 65), (64, 64, 64), (3, 0, 4)])
@pytest.mark.parametrize("size", [300, 2**28])
def test_products_are_exact(shape, size):
    rng = np.random.default_rng(1)
    a = rng.integers(-size, size, shape[:2])
    b = rng.integers(-size, size, shape[1:])
    assert (negatives.product(a, b, leaf=4) == a @ b).all()


def brute_negatives(rows, every: int) -> list[tuple]:
    used = {}
    for ident, vector, label in sorted(rows, key=repr):
        if None in (ident, label, vector) or any(x is None or not np.isfinite(x) for x in vector):
            continue
        row = (label, [int(np.floor(256 * x)) for x in vector])
        used[ident] = min(used.get(ident, row), row)
    out = []
    for a, (own, x) in used.items():
        if a % every:
            continue
        ranked = sorted((-sum(p * q for p, q in zip(x, y)), i, label) for i, (label, y) in used.items() if i != a)
        for p, i, _ in [r for r in ranked if r[2] == own][:5]:
            near = [r for r in ranked if r[2] != own and 50 * -p <= 100 * -r[0] <= 95 * -p]
            out += [(a, i, k + 1, j, -p, -s) for k, (s, j, _) in enumerate(near[:3])]
    return sorted(out)


@pytest.mark.parametrize("block_values", [10**6, 40])
def test_hard_negatives(spark, monkeypatch, block_values):
    monkeypatch.setattr(negatives, "TILE", 16)
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0.2, 0.5) for _ in range(7)], rng.randint(0, 3)) for i in range(200)]
    rows += [(i, [0.5] * 7, i % 2) for i in range(200, 300)]  # one very common vector
    rows += [
        (300, None, 1), (304, [0.5, None], 1), (308, [0.5, float("nan")], 1), (312, [float("-inf")], 1), (None, [0.5], 1),
        (316, [0.5], None), (320, [], 1), (324, [0.5, 0.5], 1), (328, [0.5] * 9, 1), (8, [0.1], 9), rows[0], rows[4],
    ]
    given = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, id int")
    found = negatives.hard_negatives(given.repartition(3), anchor_every=4, block_values=block_values)
    assert sorted(map(tuple, found.collect())) == brute_negatives(rows, 4)
    assert negatives.hard_negatives(given.limit(0), anchor_every=4).count() == 0


RULES = [urls.UrlRule("org", "/", True), urls.UrlRule("a.org", "/x/", False), urls.UrlRule("com", "/bad/", False), urls.UrlRule("com", "/good/", True)]


def test_url_rules(spark):
    cases = {
        "https://a.org/x/1?q=1": ("a.org", "/x/1", "a.org/x/", "block"),
        "HTTP://www.A.ORG/x/#top": ("www.a.org", "/x/", "a.org/x/", "block"),
        "x://a.org/y://b/x/": ("a.org", "/y://b/x/", "org/", "allow"),
        "http://ba.org/x/": ("ba.org", "/x/", "org/", "allow"),
        "http://org": ("org", "", None, "allow"),
        "http://com?/bad/": ("com", "", None, "allow"),
        "mailto:someone": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "http://x.com/\nbad/": ("x.com", "/\nbad/", None, "allow"),
        "http://x.com/" + "long/" * 10_000: ("x.com", "/" + "long/" * 10_000, None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), (0, "https://a.org/x/1?q=1"), (None, "http://c.org/")]
    pages = spark.createDataFrame([(*r, "clash", 0) for r in rows], "page_id long, url string, host string, n int").repartition(3)
    found = urls.judge_urls(pages, RULES).collect()
    assert len(found) == len(rows)
    expected = dict(enumerate(cases.values())) | {None: ("c.org", "/", "org/", "allow")}
    assert all((r.host, r.path, r.rule, r.verdict) == expected[r.page_id] for r in found)
    assert urls.judge_urls(pages.limit(0), RULES).count() == 0


def test_reputation_of_hosts(spark):
    """Made-up hosts: a bad farm under one domain, mixed and good hosts elsewhere."""
    rows = [(f"{h}.farm.com", "/bad/", 40) for h in "abcd"] + [(f"{h}.fine.com", "/good/", 40) for h in "abcdef"]
    rows += [("mixed.com", "/bad/", 20), ("mixed.com", "/good/", 20), ("lone.com", "/bad/", 1)]
    hosts = ["a.farm.com", "new.farm.com", "a.fine.com", "new.fine.com", "mixed.com", "lone.com", "other.net"]
    addresses = [f"http://{h}{path}{i}" for h, path, n in rows for i in range(n)] + [f"http://{h}/" for h in hosts]
    found = urls.judge_urls(spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string"), RULES)
    verdicts = {r.host: r.verdict for r in found.where("rule is null").collect()}
    assert verdicts == {h: "block" if "farm" in h else "allow" for h in hosts}


def test_domains(spark):
    cases = {
        "www.a.example.com": ("example.com", "com"), "shop.co.uk": ("shop.co.uk", "co.uk"), "x.shop.co.uk:80": ("shop.co.uk", "co.uk"),
        "me@a.b.de": ("b.de", "de"), "com": ("com", "com"), "": ("", ""), "a.museum.": ("a.museum", "museum"),
    }
    hosts = spark.createDataFrame([(h,) for h in cases], "host string")
    found = hosts.select("host", urls.registered_domain(hosts.host), urls.public_suffix(hosts.host)).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == cases
