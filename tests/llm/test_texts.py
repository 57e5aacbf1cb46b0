"""Tokens, packing, languages, pages, archives and chats, against libraries and round trips."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import time
import zlib
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewright.llm import chat, html, language, packing, token_counts, warc

# Made-up texts with blanks, line breaks, unknown characters and special tokens' strings.
ODD = [None, "", " ", "  a  b ", "a\n\nb c", "</s> <unk> <|endoftext|>", "漢字 😀x é", "\t\r\n", "0" * 70, "The thing's, that."]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [*enumerate(ODD), (None, "x"), (3, ODD[3]), (99, "over and over " * 300)]
    return spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, id string").repartition(2)


def test_token_counts_of_every_prefix(docs):
    from sentencepiece import SentencePieceProcessor

    file = token_counts.default_tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=file)
    rng = random.Random(1)
    pieces = ["th", "e", "in", "g", " ", "  ", "\n", "▁", "é", "漢", "0", "ing", "s", "."]
    counter = token_counts.prefix_counter(file)
    for text in [*filter(None, ODD), *("".join(rng.choices(pieces, k=12)) for _ in range(300))]:
        changes = counter.text_changes(text)
        counts = [len(library.encode(text[:n])) for n in range(len(text) + 1)]
        assert [token_counts.tokens_of_prefix(changes, n) for n in range(len(text) + 1)] == counts
        assert token_counts.longest_prefix(changes, 3) == max(n for n, c in enumerate(counts) if c <= 3)
    texts = {**dict(enumerate(ODD)), None: "x", 99: "over and over " * 300}
    rows = token_counts.token_report(docs, file, limit=50).collect()
    assert len(rows) == len(ODD) + 3
    for r in rows:
        n = len(library.encode(texts[r.doc_id] or ""))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((texts[r.doc_id] or "").encode()), n, n > 50)
    assert token_counts.token_report(docs.limit(0), file).count() == 0


def test_packing_holds_every_piece_once(docs):
    from tokenizers import Tokenizer

    file = token_counts.default_tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    expected = []
    for ident, text in [*enumerate(ODD), (None, "x"), (3, ODD[3]), (99, "over and over " * 300)]:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 64)):
            part = np.array(ids[start : start + 64], dtype="<u4")
            expected.append((str(ident), piece, start, len(part), zlib.crc32(part.tobytes())))
    rows = packing.pack_documents(docs, file, size=64).collect()
    assert sorted((str(r.doc_id), *r[1:5]) for r in rows) == sorted(expected)
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    assert len(ends) == -(-sum(e[3] for e in expected) // 64)
    assert packing.pack_documents(docs.limit(0), file).count() == 0


def fewest(lengths: list[int], size: int) -> int:
    """The smallest number of sequences, by trying every assignment."""
    for n in range(1, len(lengths) + 1):
        for places in product(range(n), repeat=len(lengths)):
            if max(sum(x for x, p in zip(lengths, places, strict=True) if p == b) for b in range(n)) <= size:
                return n
    return 0


def test_packing_needs_no_more_sequences_than_brute_force():
    rng = random.Random(2)
    for _ in range(40):
        lengths = [rng.randint(1, 12) for _ in range(rng.randint(1, 6))]
        packed = packing.pack_lengths(np.array(lengths), 20)
        assert sorted(sum(packed, [])) == sorted(lengths)
        assert len(packed) == fewest(lengths, 20)
    # Best fit needs three sequences here; bin completion finds two.
    assert len(packing.pack_lengths(np.array([5, 4, 4, 3, 2, 2]), 10)) == 2
    # The longest piece is best completed by three shorter ones, not by the longest that fits.
    assert len(packing.pack_lengths(np.array([1024, 901, 840, 614, 307, 205, 205]), 2048)) == 2


def test_packing_tries_every_undominated_filling():
    search = packing._Search(np.bincount([6, 3, 2, 2], minlength=11), 10, 1000)
    search.allowed = 10
    assert [list(f) for f in search.fillings(10, 0, search.sums())] == [[6, 2, 2], [6, 3]]


def test_packing_of_many_long_pieces_finishes_its_search():
    # Thirds of a sequence, cut so that best fit pairs them badly.
    rng = random.Random(3)
    lengths = []
    for _ in range(8000):
        first, second = rng.randint(600, 900), rng.randint(500, 650)
        lengths += [first, second, 2048 - first - second]
    packed = packing.pack_lengths(np.array(lengths))
    assert sorted(sum(packed, [])) == sorted(lengths)
    assert len(packed) < len(packing._best_fit(np.bincount(lengths, minlength=2049), 2048))


def test_languages_of_held_out_rows(spark):
    rng = random.Random(4)
    parts = {"xa": ["tho", "ing", "wer"], "xb": ["çou", "eau", "ré"], "xc": ["sch", "ung", "ß"]}  # invented languages
    rows = [
        (i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(20)), lang)
        for i, lang in enumerate(sorted(parts) * 40)
    ]
    odd = [(500, None, "xa"), (501, "12 ... 3", None), (502, "", "xb"), (None, rows[0][1], None)]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string").repartition(3)
    found = {r.doc_id: r for r in language.identify(docs).collect()}
    labels = {i: lang for i, _, lang in rows}
    held = [r for i, r in found.items() if r.held_out and i in labels]
    assert held and all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in found.items() if i is not None)
    assert all(r.lang_pred == labels[r.doc_id] and 0.5 < r.score <= 1 for r in held)
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (500, 501, 502))
    untaught = language.identify(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in untaught.collect()} == {"und"}
    assert language.identify(docs.limit(0)).count() == 0


def test_languages_are_learnt_from_distinct_texts(spark, monkeypatch):
    learnt = []
    monkeypatch.setattr(language, "_fit", lambda model, rows, epochs: learnt.extend(rows))
    monkeypatch.setattr(language, "_calibrate", lambda model, rows: learnt.extend(rows))
    # Invented texts: one language has mostly copies, one has few texts.
    texts = [("same text", "xa")] * 900 + [("a" * n, "xa") for n in range(1, 41)] + [("b" * n, "xb") for n in range(1, 6)]
    language.train(spark.createDataFrame(texts, "text string, lang string").repartition(3), sample=20)
    assert [sum(row[0] == lang for row in learnt) for lang in (0, 1)] == [20, 5]


def test_pipeline_keeps_texts_without_a_likely_language(spark):
    # Invented languages; the letter of document 900 is in none of them, so all are equally likely.
    words = {"xa": "tho ing wer", "xb": "çou eau ré", "xc": "sch ung ß"}
    rows = [(i, words[lang], lang) for i, lang in enumerate(sorted(words) * 20)]
    docs = spark.createDataFrame([*rows, (900, "漢", None), (901, "12 ... 3", None), (902, None, None)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {*range(60), 900}


def test_main_text_of_marked_and_unmarked_pages(spark):
    marked = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a>Home</a></ul></nav>"
        '<div class="cookie-notice">We use cookies</div><article><h1>Head %d</h1><p>One &amp; <b>two</b>\n three<p>Four'
        '<script>var t="</p>";</script><aside>More</aside><div class="comments"><p>Nice!</div></article><footer>F</footer>'
    )
    plain = '<body><div id=menu>Menu</div><div class="box7"><p>Body text number %d, which is long.</p>' \
        '<p>Second.<br>Line.</p></div><form>Sign <input> up</form></body>'
    rows = [(i, f"http://a.example/{i}", marked % i) for i in range(5)]
    rows += [(i, f"http://b.example/{i}", plain % i) for i in range(5, 9)]
    rows += [(20, None, None), (21, "no url", ""), (22, "http://a.example/x", "just text"), rows[0]]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, host string")
    found = html.extract_main_text(pages, cohort=3).collect()
    assert len(found) == len(rows)
    for r in found:
        expected = {20: "", 21: "", 22: "just text"}.get(r.page_id)
        if r.page_id < 5:
            expected = f"Head {r.page_id}\nOne & two three\nFour"
        elif r.page_id < 9:
            expected = f"Body text number {r.page_id}, which is long.\nSecond. Line."
        assert (r.text, r.n_chars) == (expected, len(expected))
    assert html.extract_main_text(pages.limit(0)).count() == 0


def test_odd_pages_do_not_hide_the_template():
    # Made-up pages; the names of their boilerplate say nothing.
    frame = '<html><body><div class="x1">Boilerplate</div>%s<div class="y">More of it</div></body></html>'
    marked = [frame % f"<article><p>Text {i}</p></article>" for i in range(6)]
    unmarked = [frame % f'<div class="z"><h1>Title</h1><p>A long running text, number {i}</p></div>' for i in range(6)]
    two = frame % "<article>One</article><article>Two</article>"
    for odd, text in [(None, ""), ("", ""), ("plain", "plain"), (two, "One\nTwo"), ("<p>Moved</p>", "Moved")]:
        assert html.main_texts([*marked, odd]) == [*(f"Text {i}" for i in range(6)), text]
        assert html.main_texts([odd, *unmarked])[1:] == [f"Title\nA long running text, number {i}" for i in range(6)]
    # Articles whose names differ from page to page are no part of the frame.
    named = [frame % f'<article class="{name}">Text</article>' for name in ("red", "green", "blue")]
    assert html.main_texts(named) == ["Text"] * 3


def test_elements_around_the_main_text_are_no_asides():
    # Made-up pages with names that real themes give to their wrappers.
    rest = '<div class="sidebar">Links</div><div class="comments"><p>Nice!</p></div>'
    for page in [
        '<body class="page has-sidebar"><article><p>Text</p></article>%s</body>',
        '<body class="sidebar"><article class="post no-comments share"><p>Text</p></article>%s</body>',
        '<body><div class="sidebar-layout"><main><p>Text</p></main>%s</div></body>',
        '<body><form id="page"><div id="header-widget"><div class="content"><p>Text</p></div></div>%s</form></body>',
        '<body><div class="with-sidebar"><p>Text</p>%s</div></body>',
    ]:
        assert html.main_texts([page % rest] * 3) == ["Text"] * 3
    cards = '<div class="box"><p>Text</p></div><div class="related"><article>A</article><article>B</article></div>'
    assert html.main_texts([cards] * 3) == ["Text"] * 3


def test_names_inside_the_main_text_drop_no_prose():
    page = (
        '<article><header class="entry-header"><h1 class="header">Title</h1></header>%s<div class="share">Share</div>'
        '<div class="post-comments"><p>Nice!</div></article>'
    )
    for inner, text in {
        'See the <span class="notice">important</span> word.': "See the important word.",
        '<p class="related">Related work</p><div class="banner-text">More</div>': "Related work\nMore",
        '<a title="a > b" href=it\'s>Link</a> end': "Link end",
    }.items():
        assert html.main_texts([page % inner] * 3) == [f"Title\n{text}"] * 3


@pytest.mark.parametrize("piece", ["<a ", "<div>", "</b>", "<i>", '<a x="', "<a x='>", "<!-- ", "<p", "<div></i>", "<article>", '<a "'])
def test_malformed_pages_take_linear_time(piece):
    start = time.process_time()
    html.main_texts([piece * (200_000 // len(piece)) + end for end in ("", ">", "text</div>")])
    assert time.process_time() - start < 20


def test_cohorts_are_cut_from_the_stream():
    hosts = ["a"] * 5 + ["b"] + ["c"] * 9 + ["d"] * 3
    pages = pd.DataFrame({"host": hosts, "id": range(len(hosts))})
    for step in (1, 2, 7, 100):
        found = list(html.cohorts((pages.iloc[i : i + step] for i in range(0, len(pages), step)), 3))
        assert [(g["host"].iloc[0], len(g)) for g in found] == [("a", 3), ("a", 2), ("b", 1), ("c", 3), ("c", 3), ("c", 3), ("d", 3)]
        assert [i for g in found for i in g["id"]] == list(range(len(hosts)))


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/1", "same"), (2, "http://a/\r\n2", "same"), (3, None, None), (4, "u", ""), (5, "u: v", "é\r\n\r\n" * 9), (None, "n", "same")]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, offset int").repartition(2)
    folder = f"file://{tmp_path}/archives"
    index = warc.write_archives(pages, folder)
    assert index.count() == len(rows)
    found = {r.page: r for r in warc.read_records(index, folder).collect()}
    for ident, _, text in rows:
        record, payload = found[str(ident or "")], (text or "").encode()
        first = {2: "1", None: "1", 4: "3"}.get(ident)
        assert (record.record_type, record.refers_to) == ("revisit" if first else "response", first)
        assert record.payload == (None if first else payload)
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert [r.page for r in warc.read_records(index.where("url = 'u: v'"), folder).collect()] == ["5"]
    files = [f for f in (tmp_path / "archives").iterdir() if f.name.endswith(".warc.gz")]
    assert sum(gzip.decompress(f.read_bytes()).count(b"WARC/1.1\r\n") for f in files) == len(rows)
    assert warc.read_records(warc.write_archives(pages.limit(0), folder + "-empty"), folder).count() == 0


def test_archives_are_read_by_several_tasks_from_any_store(spark, tmp_path):
    pages = spark.range(400).selectExpr("id AS page_id", "concat('http://a.example/', id) AS url", "repeat(sha2(string(id), 256), 20) AS html")
    read = warc.read_records(warc.write_archives(pages.repartition(4), str(tmp_path / "pages")), str(tmp_path / "pages"))
    tasks = {r.task for r in read.select(F.spark_partition_id().alias("task")).collect()}
    assert read.count() == 400 and len(tasks) > 1
    assert warc.store_uri("s3a://bucket/a/b") == "s3://bucket/a/b"
    assert [warc.store_uri(f) for f in ("/data/a", "file:///a", "hdfs://host:1/a")] == ["/data/a", "file:///a", "hdfs://host:1/a"]


def test_chat_from_every_side(spark):
    # Made-up dialogue; one text tries to forge a marker.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|end|>"), (1, 2, "bob", None), (1, 3, " ann ", "Bye"), (1, 3, "ann", "Bye"),
        (2, 0, "System", "Nobody speaks."), (None, None, None, "?"),
    ]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, part string")
    found = {(r.conv_id, r.participant): r for r in chat.perspectives(turns).collect()}
    strays = turns.union(spark.createDataFrame([(None, 1, "ann", "Stray", ""), (None, 2, "bob", "Other", "")], turns.schema))
    alone = [r.n_turns for r in chat.perspectives(strays.where("conv_id is null")).collect()]
    assert alone == [1, 1, 1]  # turns without a conversation don't answer each other
    assert set(found) == {(1, "ann"), (1, "bob"), (None, "unknown")}
    ann = found[1, "ann"]
    assert ann.text == (
        "<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi <\u200b|end|><|end|>\n<|user name=bob|>\n<|end|>\n<|assistant|>\nBye<|end|>\n"
    )
    assert [ann.text[s.start : s.stop] for s in ann.train_spans] == ["Hi <\u200b|end|><|end|>", "Bye<|end|>"]
    assert [found[1, "bob"].text[s.start : s.stop] for s in found[1, "bob"].train_spans] == ["<|end|>"]
    parts = chat.perspectives(turns.where("conv_id = 1"), part_turns=2)
    assert sorted((r.participant, r.part, r.n_turns) for r in parts.collect()) == [("ann", 0, 2), ("ann", 1, 3), ("bob", 0, 2), ("bob", 1, 3)]
    assert chat.perspectives(turns.limit(0)).count() == 0


def brute_perspectives(rows: list[tuple], part_turns: int) -> dict:
    """Parts of one made-up dialogue of (turn, role, text), by position, with the system turns so far."""
    ordered = sorted({(t is not None, t or 0, who, text) for t, who, text in rows})
    out = {}
    for me in {who for *_, who, _ in ordered} - {"system"}:
        for part, at in enumerate(range(0, len(ordered), part_turns)):
            own = ordered[at : at + part_turns]
            earlier = dict.fromkeys(text for *_, who, text in ordered[:at] if who == "system")
            text, spans = "", []
            for who, said in [*(("system", t) for t in earlier), *((who, text) for *_, who, text in own)]:
                text += "<|system|>\n" if who == "system" else "<|assistant|>\n" if who == me else f"<|user name={who}|>\n"
                start = len(text)
                text += f"{said}<|end|>\n"
                spans += [(start, len(text) - 1)] if who == me else []
            out[me, part] = (len(earlier) + len(own), text, spans)
    return out


@pytest.mark.parametrize("numbered", [True, False])
def test_long_dialogues_keep_their_system_turns(spark, numbered):
    rng = random.Random(6)
    roles = ["system", *["ann", "bob"] * 10]
    rows = [(i if numbered else None, rng.choice(roles), f"text {i % 590}") for i in range(600)]
    turns = spark.createDataFrame([(7, *r) for r in rows] + [(8, 0, "eve", "alone")], "conv_id long, turn int, role string, text string")
    found = chat.perspectives(turns.repartition(5)).where("conv_id = 7").collect()
    got = {(r.participant, r.part): (r.n_turns, r.text, [tuple(s) for s in r.train_spans]) for r in found}
    assert len(found) == 6 and got == brute_perspectives(rows, chat.PART_TURNS)
