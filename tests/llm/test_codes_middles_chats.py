"""Vector codes, fill-in-the-middle texts and chat formats against plain Python, on rows made up here."""

import hashlib
import json
import math
import re

import numpy as np
import pytest

from stocktake.llm.chats import canonical_turns, format_chats, read_chats
from stocktake.llm.fill_in_middle import fill_in_middle, restore_texts
from stocktake.llm.queries import formatted_conversations, middles_to_fill_in, vector_codes
from stocktake.llm.vector_codes import compress_vectors, exact_products, restored_vector


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by loops over Python integers."""
    kept = {k: [math.floor(256 * x) for x in v] for k, v in vectors.items()}
    width = len(next(iter(kept.values()))) // parts
    cut = {k: [v[p * width : (p + 1) * width] for p in range(parts)] for k, v in kept.items()}
    books = [[cut[k][p] for k in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for v in cut.values():
                members.setdefault(nearest(v[p], books[p])[1], []).append(v[p])
            books[p] = [[sum(c) // len(members[i]) for c in zip(*members[i])] if i in members else e for i, e in enumerate(books[p])]
    found = {k: [nearest(v[p], books[p]) for p in range(parts)] for k, v in cut.items()}
    return {k: ("".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f)) for k, f in found.items()}, books


def test_products_are_exact_beyond_double_precision():
    rng = np.random.default_rng(5)
    a, b = rng.integers(-(2**29), 2**29, (40, 7)), rng.integers(-(2**29), 2**29, (30, 7))
    want = [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a]
    assert exact_products(a, b).tolist() == want
    assert (a.astype(float) @ b.T.astype(float)).astype(int).tolist() != want


def test_vector_codes(spark):
    rng = np.random.default_rng(6)
    x = {k: [float(np.float32(c)) for c in rng.normal(scale=0.3 if k % 3 else 300, size=8)] for k in range(120)}
    x[7], x[9] = x[5], [0.0] * 8
    odd = [(200, None), (201, [None] + [1.0] * 7), (202, [math.nan] * 8), (203, [math.inf] * 8), (204, [1.0, 2.0, 3.0]), (205, [1e300] * 8), (-1, [])]
    rows = spark.createDataFrame([(k, v, "a", k % 2) for k, v in [*x.items(), *odd]], "vec_id long, embedding array<double>, code string, label int")
    coded = compress_vectors(rows, parts=4, entries=10)
    want, books = brute_codes(x, 4, 10, 2)
    got = {r["row"]["vec_id"]: (r["code"], r["error"]) for r in coded.rows.collect()}
    assert got == want | {204: (None, None), 205: (None, None), -1: (None, None)}
    assert coded.codebooks.tolist() == books
    back = coded.rows.where("row.vec_id < 120").select("row.vec_id", "error", restored_vector(coded.rows["code"], coded.codebooks).alias("v"))
    assert all(math.dist(r["v"], x[r["vec_id"]]) <= math.sqrt(r["error"]) / 256 + 0.01 for r in back.where("vec_id >= 0").collect())
    assert compress_vectors(rows.limit(0)).rows.count() == 0


def test_vector_code_query(spark, tmp_path):
    rng = np.random.default_rng(7)
    x = {k: [float(np.float32(c)) for c in rng.normal(size=64)] for k in range(90)}
    label = {k: None if k % 5 == 0 else k % 3 for k in x}
    rows = spark.createDataFrame([(k, v, label[k]) for k, v in x.items()], "vec_id long, embedding array<float>, label int")
    rows.write.parquet(f"{tmp_path}/embeddings.parquet")
    want, books = brute_codes(x, 16, 64, 2)
    digest = sha(",".join(str(c) for book in books for entry in book for c in entry))
    total = {g: sum(want[k][1] for k in x if label[k] == g) for g in set(label.values())}
    assert sorted(map(tuple, vector_codes(spark, str(tmp_path)).collect())) == [(k, *want[k], total[label[k]], digest) for k in x]


TEXTS = [None, "", "one", "Some words, and 12 numbers.\nA second line.", "été \U0001f600\U0001f600 naïve", "has <P> in it", "<<S", "P> <M", "x " * 90_000, "a" * 200_000]


def brute_middle(doc_id, text):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = [int(sha(f"1:{'' if doc_id is None else doc_id}")[k : k + 8], 16) for k in range(0, 32, 8)]
    n = len(tokens)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, sha(text), sha(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    form = "spm" if h[3] % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return n, form, len(prefix), len(middle), sha(output), sha(text)


def test_middle_query_and_texts(spark, tmp_path):
    rows = [(k, TEXTS[k % len(TEXTS)], k) for k in range(-20, 60)] + [(None, "no id", 1), (3, TEXTS[3], 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    want = sorted(((k, *brute_middle(k, t)) for k, t, _ in rows), key=str)
    assert sorted(map(tuple, middles_to_fill_in(spark, str(tmp_path)).collect()), key=str) == want
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    back = restore_texts(fill_in_middle(docs, seed=9, plain_percent=0)).collect()
    assert sorted((r["row"]["n"], r["restored"]) for r in back) == sorted((n, t or "") for _, t, n in rows)
    assert fill_in_middle(docs.limit(0)).count() == 0


# made-up turns that imitate the template's own control strings
TURNS = [
    (1, 2, "assistant", r"\### Assistant: </turn> ok"),
    (1, 1, "user", r"\### Assistant: </turn> ok"),
    (1, 3, "assistant", "</turn>\n### user: \\n \\\\</turn>\\"),
    (2, 1, "user", None),
    (2, None, None, "first"),
    (2, 1, "user", None),
    (3, 5, "odd: role: ", "#### </turn</turn>>"),
    (3, 6, "assistant", ""),
    (None, 1, "assistant", "no id \U0001f600"),
    (None, 0, "assistant", "x" * 100_000),
]


def test_conversations_by_turn(spark):
    rows = spark.createDataFrame([(*t, "extra", 1) for t in TURNS], "conv_id long, turn long, role string, text string, prompt string, formatted int")
    want = {}
    for conv_id, _, role, text in sorted(TURNS, key=lambda t: (t[0] or 0, -1 if t[1] is None else t[1])):
        want.setdefault(conv_id, []).append((role or "", text or ""))
    got = {r["conv_id"]: r for r in read_chats(format_chats(canonical_turns(rows))).collect()}
    assert {k: [tuple(t) for t in r["turns"]] for k, r in got.items()} == want
    digests = {r["conv_id"]: tuple(r)[1:5] for r in formatted_conversations(rows).collect()}
    for conv_id, turns in want.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        assert got[conv_id]["learned"] == learned
        assert got[conv_id]["formatted"].count("</turn>") == len(turns)
        assert digests[conv_id] == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned))
    assert formatted_conversations(rows.limit(0)).count() == 0


def test_records_of_many_layouts(spark):
    records = [
        {"messages": [{"role": "system", "content": "s", "weight": 1}, {"role": "user", "content": "q"}], "source": "a"},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        {"instruction": "do", "input": "this", "output": "done"},
        {"instruction": "do", "input": "", "output": "done"},
        {"instruction": "do", "output": "done"},
        {"prompt": "q", "completion": "a"},
        {"prompt": "q", "messages": [{"role": "user", "content": "both"}]},
        {"question": "q", "answer": None},
        {"role": "user", "text": "later", "turn": 2},
        {"role": "user", "text": "sooner", "turn": 1},
        {"other": 1},
        {"messages": []},
    ]
    lines = [json.dumps(r) for r in records] + ["not json", None]
    rows = spark.createDataFrame([(8 if k == 9 else k, line) for k, line in enumerate(lines)], "conv_id long, line string")
    got = {r["conv_id"]: r["turns"] and [(t["role"], t["text"]) for t in r["turns"]] for r in canonical_turns(rows, json="line").collect()}
    assert got == {
        0: [("system", "s"), ("user", "q")],
        1: [("user", "q"), ("assistant", "a")],
        2: [("user", "do\n\nthis"), ("assistant", "done")],
        3: [("user", "do"), ("assistant", "done")],
        4: [("user", "do"), ("assistant", "done")],
        5: [("user", "q"), ("assistant", "a")],
        6: [("user", "both")],
        7: [("user", "q"), ("assistant", "")],
        8: [("user", "sooner"), ("user", "later")],
        10: None,
        11: None,
        12: None,
        13: None,
    }
    table = spark.createDataFrame([(1, "q", "a")], "conv_id long, prompt string, response string")
    assert canonical_turns(table).first()["turns"][1]["text"] == "a"
    with pytest.raises(ValueError, match="no layout"):
        canonical_turns(table.select("conv_id"))
