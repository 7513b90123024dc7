"""What the corpus queries return for whole tables, and each stage of the pipeline, against plain Python.

All addresses, numbers and texts are made up for the tests.
"""

import base64
import hashlib
import os
import random
import re
import zlib

import pytest

import corpus_pipeline
from stocktake.llm import mixing, queries

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _sound(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        doubled = [2 * d - 9 * (d > 4) if k % 2 else d for k, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    found = ["mail bob@mail.example.org or 10.0.0.256 or 10.0.0.25", "card 4111 1111 1111 1111, 4111-1111-1111-1112", "\U0001f600 call +44 (20) 7946-0018 or +1 2"]
    noise = ["".join(rng.choices("0149 .-+()@ab", k=60)) for _ in range(300)]
    return [None, "", "\u00bd 12", *found, found[0], *noise, "the quick brown fox and the dog " * 40, "der schnelle braune Fuchs und der Hund " * 40]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    rows = [(k * 7, t, None if k % 9 == 0 else "de" if t and "Hund" in t else "en", "web" if k % 3 else None, len(t or ""), 1) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, spans int").write.parquet(f"{root}/documents.parquet")
    html = [None, "", "<p>\u00e9</p>", "<p>\u00e9</p>", "x" * 70_000]
    urls = [None, "no address", "http://Shop.ORG/a?b", "http://a.example.org/es/1", "http://example.org/en/12#x", "x://b.com/fr/", "x://b.com/de/q", "x://borg/es/"]
    pages = [(k, u, html[k % len(html)], "x") for k, u in enumerate(urls)]
    spark.createDataFrame(pages, "page_id long, url string, html string, rule string").write.parquet(f"{root}/pages.parquet")
    return root


def test_personal_data(spark, folder, texts):
    got = {r["doc_id"]: r for r in queries.personal_data_spans(spark, folder).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        spans = {kind: [m.span() for m in re.finditer(form, text or "") if _sound(kind, m.group())] for kind, form in KINDS.items()}
        r, listed = got[k * 7], [f"{kind}:{a}:{b}" for kind, found in spans.items() for a, b in found]
        assert [r[f"n_{kind}"] for kind in KINDS] == [len(found) for found in spans.values()]
        assert r["base_sha256"] == _sha(",".join(listed))
        assert set(listed) <= set(r["spans"].split(",")) | {""}


def test_tokens(spark, folder, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.token_round_trip(spark, folder).collect()}
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        digest = hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
        assert got[k * 7] == (len(ids), digest, _sha(library.decode(ids, skip_special_tokens=False)))


def test_languages(spark, folder, texts):
    got = {r["doc_id"]: r for r in queries.language_identification(spark, folder).collect()}
    for k, text in enumerate(texts):
        r = got[k * 7]
        assert r["held_out"] == (zlib.crc32(str(k * 7).encode()) % 4 == 2) and 0 <= r["score"] <= 1
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in text or ""))


def test_page_verdicts(spark, folder):
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in queries.page_verdicts(spark, folder).collect()}
    assert got == {
        0: ("", "", None, "allow"), 1: ("", "", None, "allow"),
        2: ("shop.org", "/a", "org/", "allow"), 3: ("a.example.org", "/es/1", "example.org/es/", "block"),
        4: ("example.org", "/en/12", "example.org/en/1", "block"), 5: ("b.com", "/fr/", "com/fr/", "allow"),
        6: ("b.com", "/de/q", "com/de/", "block"), 7: ("borg", "/es/", None, "allow"),
    }


def test_archived_pages(spark, folder):
    payloads = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    for r in queries.archived_pages(spark, folder).collect():
        data = payloads[r["page_id"]]
        last = max(k for k, other in payloads.items() if other == data)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if last == r["page_id"] else ("revisit", last))


def test_blocks_grow_with_the_text(spark, folder, monkeypatch):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    monkeypatch.setattr(mixing, "_MOST_BLOCKS", 16)
    monkeypatch.setattr(mixing, "_GROUPS", 2)
    rows = mixing.mix_sources(docs, mixing.tempered_weights(docs), block_chars=10).select("row.doc_id", "row.source", "block", "release", "due", "slot").collect()
    assert len(rows) == docs.count() and 8 <= len({(r["source"], r["block"]) for r in rows}) <= 18
    assert all(r["release"] <= r["slot"] < r["due"] for r in rows)


def test_pipeline_stages(spark):
    # the further columns have names that stages use themselves
    schema = "doc_id long, text string, lang string, source string, n_chars long, kept_id long, kept_key string, slot int, masked int, row int"
    words = [f"word{k}" for k in range(60)]
    base = " ".join(words)
    texts = [base, base + " more", base, None, "", "other " + " ".join(reversed(words)), "mail to bob@mail.example.org " + " ".join(words[::2])]
    docs = spark.createDataFrame([(k, t, "en", None if k % 2 else "web", len(t or ""), k, "x", k, k, k) for k, t in enumerate(texts)] * 2, schema)
    stages = dict(corpus_pipeline.STAGES)
    for name, stage in stages.items():
        assert stage(spark, docs.limit(0), "").count() == 0
        if name != "tokens":
            assert stage(spark, docs, "").columns == docs.columns
    assert {r["doc_id"] for r in stages["language"](spark, docs, "").collect()} == {0, 1, 2, 5, 6}
    assert sorted(r["doc_id"] for r in stages["near_duplicates"](spark, docs, "").collect()) == [0, 3, 4, 5, 6]
    hidden = {r["doc_id"]: r for r in stages["personal_data"](spark, docs, "").collect()}
    assert hidden[6]["text"].startswith("mail to <EMAIL> word0") and hidden[6]["n_chars"] == len(hidden[6]["text"])
    assert [hidden[k]["text"] for k in range(6)] == texts[:6]
    assert sorted(map(tuple, stages["mixing"](spark, docs, "").collect()), key=str) == sorted(map(tuple, docs.collect()), key=str)
    assert stages["tokens"](spark, docs, "").count() == 2 * len(texts)
