"""Exact and near duplicates, repeated passages and test items, against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from tablewright.llm import decontamination, exact_dedup, repeats, simhash
from tablewright.llm.components import connected_components

SCHEMA = "doc_id long, text string, digest string, row int"  # the last two clash with inner names


def words(rng: random.Random, n: int) -> list[str]:
    return [rng.choice("abcdefgh") + rng.choice("aeiou") + rng.choice("klmnrst") for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, shared passages, odd white space, nulls."""
    rng = random.Random(5)
    shared = words(rng, 40)
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "One", 5: "aka " * 90, 6: "é b  c"}
    for i in range(10, 40):
        body = words(rng, rng.randint(1, 120))
        at = rng.randint(0, len(body))
        out[i] = " ".join(body[:at] + (shared[: rng.randint(30, 40)] if i % 3 == 0 else []) + body[at:])
    for i in range(40, 60):
        copy = out[rng.randint(10, 39)].split(" ")
        if i % 2:
            copy[rng.randrange(len(copy))] = "changed"
        out[i] = " ".join(copy)
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"d{i}", i) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", "x", 0)], SCHEMA).repartition(3)


def test_exact_duplicates(docs, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text or ""].append(i)
    last = max(texts)
    for row in exact_dedup.duplicate_report(docs, salts=2).collect():
        if row.doc_id is None:
            assert (row.keep_id, row.group_size, row.kept) == (None, 1, True)
            continue
        text = texts[row.doc_id] or ""
        assert row.keep_id == max(groups[text])
        assert row.group_size == len(groups[text]) + (last in groups[text])  # one row is given twice
        assert row.kept == (row.doc_id == row.keep_id)
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.distinct_documents(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([None, *map(max, groups.values())])


def fingerprint(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i : i + 3]), 42) for i in range(max(1, len(found) - 2))] if found else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values: list[int], most: int) -> list[int]:
    """The first linked position of each value, by trying all pairs again and again."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values[:i]):
                if (a ^ b).bit_count() <= most and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def test_near_duplicates(docs, texts):
    ids = sorted(texts)
    prints = [fingerprint(texts[i]) for i in ids]
    label = components(prints, 3)
    expected = {i: (f"{prints[k]:016x}", ids[label[k]]) for k, i in enumerate(ids)}
    rows = [r for r in simhash.near_duplicates(docs).collect() if r.doc_id is not None]
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == expected
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted({c for _, c in expected.values()})


@pytest.mark.parametrize("node_rows", [10**6, 5])
def test_links_of_dense_and_of_split_nodes(spark, node_rows):
    rng = random.Random(3)
    near = [0xABCDEF0123456789 ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(150)]
    values = sorted({*near, *(rng.getrandbits(64) for _ in range(100)), 0, 2**64 - 1})
    signed = np.array(values, dtype=np.uint64).view(np.int64).tolist()
    found = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "print long"), node_rows=node_rows)
    label = components(values, 3)
    at = {v: i for i, v in enumerate(signed)}
    joined = list(range(len(values)))
    for row in found.collect():
        a, b = joined[at[row.a]], joined[at[row.b]]
        assert label[at[row.a]] == label[at[row.b]]
        joined = [min(a, b) if x in (a, b) else x for x in joined]
    assert joined == label


@pytest.mark.parametrize("group_rows", [10**6, 3, 0])
def test_repeated_passages(docs, texts, group_rows):
    window = 12
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    given = [*split.values(), split[max(texts)]]
    runs = Counter(tuple(w[i : i + window]) for w in given for i in range(len(w) - window + 1))
    rows = repeats.without_repeats(docs, window=window, anchor=4, group_rows=group_rows).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        own = split.get(row.doc_id, ["no", "id"])
        gone = {i + k for i in range(len(own) - window + 1) if runs[tuple(own[i : i + window])] > 1 for k in range(window)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.kept_text == " ".join(w for i, w in enumerate(own) if i not in gone)


def test_contained_items(spark, docs, texts):
    rng = random.Random(9)
    item = words(rng, 30)
    changed = [*item[:15], "other", *item[16:]]  # lacks 5 of 26 shingles
    half = item[:15] + words(rng, 15)
    more = [(70, "x " * 50 + ", ".join(item).upper() + " y" * 50), (71, " ".join(changed)), (72, " ".join(half)), (73, "tiny item")]
    given = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    tests = spark.createDataFrame(
        [(1, " ".join(item)), (2, "Tiny item!"), (3, None), (4, "..."), (5, " ".join(item))], "item_id int, text string"
    )
    found = decontamination.contained_items(given, tests, block_items=2).collect()
    assert sorted((r.doc_id, r.item_id, r.n_found, r.n_shingles) for r in found) == [
        (70, 1, 26, 26), (70, 5, 26, 26), (71, 1, 21, 26), (71, 5, 21, 26), (73, 2, 1, 1),
    ]
    assert decontamination.clean_documents(given, tests).count() == given.count() - 3


def test_short_and_unspaced_items_are_found_as_by_brute_force(spark):
    def split(text: str | None) -> list[str]:
        out, word = [], ""
        for c in [*(text or "").lower(), " "]:
            unspaced = "\u3040" <= c <= "\u30ff" or "\u4e00" <= c <= "\u9fff" or "\u0e00" <= c <= "\u0e7f"
            if word and (unspaced or not c.isalnum()):
                out.append(word)
                word = ""
            if c.isalnum():
                if unspaced:
                    out.append(c)
                else:
                    word += c
        return out

    def runs(found: list[str], k: int) -> set[tuple[str, ...]]:
        return {tuple(found[i : i + k]) for i in range(len(found) - k + 1)}

    # Made-up test items and texts.
    items = ["What is Kafka?", "Yes", "水的沸点是多少度,请回答。", "富士山の高さ", "เมืองหลวง", "one two three four five six", None, "", "?!"]
    filler = "some ordinary words before and after "
    texts = [filler + (i or "") + " " + filler for i in items] + [i and i.upper() for i in items]
    texts += ["我问你水的沸点是多少度请回答吧谢谢", "日本の富士山の高さは", "what was kafka", "水的沸点", "yes, yes", "one two three four five"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    expected = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            own = split(item)
            wanted = runs(own, min(5, len(own))) if own else set()
            found = len(wanted & runs(split(text), min(5, len(own))))
            if wanted and found >= 0.8 * len(wanted):
                expected.add((d, i, found, len(wanted), len(own)))
    assert len(expected) > 12
    found = decontamination.contained_items(docs, tests, block_items=4).collect()
    assert {(r.doc_id, r.item_id, r.n_found, r.n_shingles, r.n_words) for r in found} == expected
    # A word such as "yes" is no leak in a longer text, only by itself.
    gone = {d for d, i, *_ in expected if i != 1} | {len(items) + 1}
    assert {r.doc_id for r in decontamination.clean_documents(docs, tests).collect()} == set(range(len(texts))) - gone


def test_near_duplicates_of_which_rows_share_an_id(spark):
    # The words of a text differ from row to row, but for copies; the ids don't.
    texts = ["alpha beta gamma delta", "alpha beta gamma delta", "one two three four", None, ""]
    docs = spark.createDataFrame([(i, t) for i in (7, None) for t in texts], "doc_id long, text string")
    kept = simhash.one_of_each(docs).collect()
    assert Counter((r.doc_id, r.text or "") for r in kept) == {(7, t): 1 for t in ("", *texts[1:3])}


def test_components_of_a_star(spark):
    edges = spark.range(1, 3000).selectExpr("0L AS a", "id AS b").union(spark.createDataFrame([(5000, 5001), (5001, 5002), (9, 9)], "a long, b long"))
    found = {r.node: r.root for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(1, 3000), 0), 5001: 5000, 5002: 5000}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert exact_dedup.duplicate_report(none).count() == exact_dedup.distinct_documents(none).count() == 0
    assert simhash.near_duplicates(none).count() == simhash.one_of_each(none).count() == 0
    assert repeats.without_repeats(none).count() == 0
    assert decontamination.contained_items(none, docs, item_col="doc_id", id_col="row").count() == 0
    assert decontamination.clean_documents(docs, spark.createDataFrame([], "item_id long, text string")).count() == docs.count()
