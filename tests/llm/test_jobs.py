"""Jobs over whole tables, and the pipeline from raw documents to packed sequences."""

from __future__ import annotations

import base64
import hashlib
import zlib

import numpy as np
import pytest

import corpus_pipeline
from tablewright.llm import jobs, simhash, token_counts
from tablewright.sources.tables import read_table


def rows_of(spark, folder: str, table: str, *columns: str) -> list:
    return read_table(spark, folder, table).select(*columns).collect()


def test_archives_hold_every_page(spark, sf_small):
    pages = {r.page_id: (r.html or "").encode() for r in rows_of(spark, sf_small, "pages", "page_id", "html")}
    first: dict[bytes, int] = {}
    for ident in sorted(pages):
        first.setdefault(pages[ident], ident)
    found = jobs.page_archives(spark, sf_small).collect()
    assert len(found) == len(pages)
    for r in found:
        payload = pages[r.page_id]
        original = first[payload]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), digest)
        expected = ("response", None) if original == r.page_id else ("revisit", original)
        assert (r.record_type, r.refers_to) == expected


def test_tokens_of_every_document(spark, sf_small):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=token_counts.default_tokenizer("piece_bpe_32k.model"))
    texts = {r.doc_id: r.text or "" for r in rows_of(spark, sf_small, "documents", "doc_id", "text")}
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in jobs.document_tokens(spark, sf_small).collect()}
    counts = {i: len(library.encode(t)) for i, t in texts.items()}
    assert found == {i: (len(t.encode()), counts[i], counts[i] > 4096) for i, t in texts.items()}


@pytest.mark.parametrize(
    ("job", "table", "key", "columns"),
    [
        (jobs.page_texts, "pages", "page_id", {"url": "string", "text": "string", "n_chars": "bigint"}),
        (jobs.document_languages, "documents", "doc_id", {"held_out": "boolean", "lang_pred": "string", "score": "double"}),
        (jobs.near_duplicate_groups, "documents", "doc_id", {"fingerprint": "string", "component_id": "bigint"}),
        (jobs.repeated_passages, "documents", "doc_id", {"n_words": "bigint", "n_removed": "bigint", "kept_sha256": "string"}),
    ],
)
def test_one_row_for_each_given_row(spark, sf_small, job, table, key, columns):
    found = job(spark, sf_small)
    assert columns.items() <= dict(found.dtypes).items()
    assert sorted(r[0] for r in found.select(key).collect()) == sorted(r[0] for r in rows_of(spark, sf_small, table, key))


def test_pipeline_packs_what_all_stages_keep(spark, sf_small):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(token_counts.default_tokenizer("word_bpe_49k.json"))
    texts = {r.doc_id: r.text or "" for r in rows_of(spark, sf_small, "documents", "doc_id", "text")}
    pieces = corpus_pipeline.run(spark, sf_small).collect()
    kept = {r.doc_id for r in pieces}
    leaks = {r.doc_id for r in jobs.benchmark_leaks(spark, sf_small).collect()}
    assert kept and kept < set(texts) and not kept & leaks
    # No two documents that stay are near copies of each other.
    prints = np.array([simhash.fingerprint(texts[i]) for i in kept], dtype=np.uint64)
    apart = np.bitwise_count(prints[:, None] ^ prints[None])
    assert (apart[~np.eye(len(prints), dtype=bool)] > simhash.MAX_BITS).all()
    # The pieces of a document are all of its tokens.
    ids = {i: [*library.encode(texts[i], add_special_tokens=False).ids, 0] for i in kept}
    for r in pieces:
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], dtype="<u4")
        assert r.ids_crc32 == zlib.crc32(part.tobytes())
    assert sum(r.length for r in pieces) == sum(map(len, ids.values()))
