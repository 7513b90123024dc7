"""Document operators against brute force, on rows made up for the tests, odd ones included."""

import glob
import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import pytest

from corpus_pipeline import drop_near_duplicates, encode_tokens
from stocktake.llm.bpe import _Remembered, add_tokens
from stocktake.llm.domain_scores import score_likeness
from stocktake.llm.language import fit_dictionaries, language_classifier
from stocktake.llm.mixing import mix_sources, schedule, tempered_weights
from stocktake.llm.near_duplicates import near_duplicates
from stocktake.llm.personal_data import find_personal_data, mask_personal_data, seed_spans
from stocktake.llm.quality import judge_quality
from stocktake.llm.storage import Scratch

SCHEMA = "doc_id long, text string, lang string, source string, score int, row string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _table(spark, texts, langs=("en",)):
    """Rows with extra columns whose names also occur among results."""
    rows = [(k, t, langs[k % len(langs)], f"s{k % 3}" if k % 5 else None, 7, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _edited(rng, words, edits):
    out = list(words)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"w{rng.randrange(10**6)}"
    return " ".join(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [f"word{rng.randrange(900)}" for _ in range(120)]
    passage = " ".join(base[:60])
    near = [_edited(rng, base, rng.randrange(7)) for _ in range(60)]
    sharing = [passage + " " + " ".join(f"own{rng.randrange(10**6)}" for _ in range(90)) for _ in range(40)]
    return [None, "", " \n", "one", "ONE", "one two", "one two", "\u00a0", "\u00e9t\u00e9 " * 3000, *near, near[0], near[0].upper(), *sharing]


def _linked(texts, size, percent):
    sets = []
    for t in texts:
        w = WORDS.findall((t or "").lower())
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    part = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and part[i] != part[j]:
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    return [(i, len(s), part[i], part[i] == i) for i, s in enumerate(sets)]


def test_near_duplicates_lose_no_link(spark, texts):
    got = near_duplicates(_table(spark, texts), shingle_words=3, percent=85).select("doc_id", "n_shingles", "component_id", "kept")
    assert sorted(map(tuple, got.collect())) == _linked(texts, 3, 85)


def test_near_duplicates_without_ids(spark):
    words = [f"w{k}" for k in range(100)]
    near = [" ".join([*words, f"end{k}"]) for k in range(4)]
    for ids in ([None, 1, None, 2], [None] * 4, [3] * 4):
        docs = spark.createDataFrame(list(zip(ids, near)), "doc_id long, text string")
        assert near_duplicates(docs).where("kept").count() == 1


def _shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {path: os.path.getsize(path) for folder in folders for path in glob.glob(f"{folder}/*/shuffle_*.data")}


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_near_duplicates_shuffle_no_text(spark, monkeypatch, tmp_path, no_broadcast):
    plans, keep = [], Scratch.keep
    monkeypatch.setattr(Scratch, "keep", lambda self, df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or keep(self, df))
    _table(spark, ["one two three four", "one two three five", "six"]).write.parquet(f"{tmp_path}/docs")
    near_duplicates(spark.read.parquet(f"{tmp_path}/docs"), shingle_words=3, percent=85)
    assert len(plans) > 5
    assert not [p for p in plans if re.search(r"Exchange hashpartitioning.*\n.*Project \[[^\n]*\btext#\d+, ", p)]


def test_kept_documents_stay_in_place(spark, tmp_path, no_broadcast):
    rng = random.Random(7)
    texts = [" ".join(f"{rng.getrandbits(96):x}" for _ in range(200)) for _ in range(1000)]  # made-up words
    _table(spark, texts + [t + " more" for t in texts[:50]]).write.parquet(f"{tmp_path}/docs")
    before = _shuffle_files(spark)
    kept = drop_near_duplicates(spark, spark.read.parquet(f"{tmp_path}/docs"), "")
    assert sorted(r["doc_id"] for r in kept.select("doc_id", "text").collect()) == list(range(1000))
    assert sum(size for path, size in _shuffle_files(spark).items() if path not in before) < sum(map(len, texts))


def test_long_lists_lose_no_link(spark):
    """Twenty texts share one rare passage; links join some of them that are no neighbours in its list."""
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    passage = " ".join(f"rare{k}" for k in range(8))
    texts = []
    for size in range(60, 100, 4):
        base = [*rng.choices(words, k=size), passage]
        texts += [" ".join(base), " ".join([*base, "end"])]
    rng.shuffle(texts)
    got = near_duplicates(_table(spark, texts), shingle_words=3, percent=85).select("doc_id", "n_shingles", "component_id", "kept")
    assert sorted(map(tuple, got.collect())) == _linked(texts, 3, 85)


def test_empty_tables(spark):
    docs = _table(spark, [])
    for result in (near_duplicates(docs), judge_quality(docs), find_personal_data(docs), mix_sources(docs, tempered_weights(docs)), score_likeness(docs, docs)):
        assert result.count() == 0
    assert fit_dictionaries(docs) == {}


def test_seed_spans_equal_plain_expressions():
    rng = random.Random(1)
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3000):
        text = "".join(rng.choices("ab@@..12+-() x", k=30))
        assert [s[1:] for s in seed_spans(text) if s[0] == "email"] == [m.span() for m in plain.finditer(text)]
    assert seed_spans("x 1.2.3.256 1.2.3.4.5") == [("ip", 12, 19)]
    assert seed_spans(None) == []


def test_context_discovers_identifiers(spark):
    # Invented addresses and numbers; the last ones have a form that no expression knows.
    known = [f"please write to user{k}@mail.example.org today" for k in range(12)]
    docs = _table(spark, [*known, "please write to user99(at)mail55512 today", "it has 1234567x parts", None])
    found = {r["row"]["doc_id"]: r["spans"] for r in find_personal_data(docs).collect()}
    masked = {r["row"]["doc_id"]: r["masked"] for r in mask_personal_data(docs).collect()}
    assert masked[12] == "please write to <EMAIL> today"
    assert masked[0] == "please write to <EMAIL> today"
    assert found[13] == [] and masked[14] is None


def test_context_discovers_several_words(spark):
    # Invented addresses and numbers.
    mails = [f"please write to user{k}@mail.example.org today" for k in range(6)]
    phones = [f"you can call +44 20 7946 00{k} now" for k in range(10, 16)]
    odd = {
        "please write to jane(at)example.org today": "please write to <EMAIL> today",
        "please write to jane dot doe at example dot org today": "please write to <EMAIL> today",
        "please write to 12 345 people": "please write to 12 345 people",
        "you can call 020 7946 0018 now": "you can call <PHONE> now",
        "you can call (020) 7946-0019 now": "you can call <PHONE> now",
        "look at example.org or 020 7946 0018x": "look at example.org or 020 7946 0018x",
        **{f"you can call 0{k} 555 {k}{k} now": "you can call <PHONE> now" for k in range(20, 30)},
    }
    docs = _table(spark, [*mails, *phones, *odd])
    masked = {r["row"]["text"]: r["masked"] for r in mask_personal_data(docs).collect()}
    assert {t: masked[t] for t in odd} == odd


def test_blocks_keep_their_deadlines(spark):
    docs = _table(spark, [None, *("abc " * (k % 40) for k in range(800))])
    rows = mix_sources(docs, tempered_weights(docs), block_chars=500).select("row.doc_id", "row.source", "block", "release", "due", "slot").collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(801))
    assert all(r["release"] <= r["slot"] < r["due"] for r in rows)
    assert len({r["slot"] for r in rows}) == len({(r["source"], r["block"]) for r in rows})


def test_long_mixtures_keep_their_weights():
    weights = [0.6131, 0.3, 0.0469, 0.0393, 0.0007]
    blocks = [round(20_000 * w) for w in weights]
    taken = [0] * len(weights)
    for source, block, _, _, slot in schedule(blocks, weights):
        assert block == taken[source]
        taken[source] += 1
        targets = [w / sum(weights) * (slot + 1) for w in weights]
        assert all(abs(n - t) < 1 + 1e-6 for n, t, all_of_it in zip(taken, targets, blocks) if n < all_of_it)
    assert taken == blocks


def test_tokens_are_stored_with_their_place_in_the_mixture(spark):
    docs = _table(spark, [f"text {k} " * 3000 for k in range(60)])
    want = {r["doc_id"]: r["slot"] for r in mix_sources(docs, tempered_weights(docs)).select("row.doc_id", "slot").collect()}
    rows = encode_tokens(spark, docs.repartition(7), "").select("doc_id", "slot").collect()
    assert {r["doc_id"]: r["slot"] for r in rows} == want
    assert [r["slot"] for r in rows] == sorted(want.values()) and len(set(want.values())) > 5


def test_tokens_equal_the_library(spark, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(3)
    texts = [*texts, "It's <|endoftext|> \u03a3\u03c3 \U0001f600", *("".join(rng.choices("aeinst", k=12)) for _ in range(300))]
    for row in add_tokens(_table(spark, texts).select("doc_id", "text", "score"), "word_bpe_49k.json").collect():
        want = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert bytes(row["ids"]) == b"".join(i.to_bytes(4, "little") for i in want)
        assert row["decoded"] == library.decode(want, skip_special_tokens=False)


def test_remembered_words_take_little_memory():
    asked = Counter()

    def encode(word):
        asked[word == "the"] += 1
        return word.encode()

    known = _Remembered(encode)
    tracemalloc.start()
    for k in range(350_000):
        assert known[f"w{k}"] == b"w%d" % k
        assert known["the"] == b"the"
    taken = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert taken < 32 << 20
    assert asked == {True: 1, False: 350_000}


def test_quality_counts(spark, texts):
    texts = [*texts, "a b\na b\n\n#x a b", "one two three four five six seven eight " * 9]
    for row in judge_quality(_table(spark, texts, ("en", None))).collect():
        text = texts[row["doc_id"]] or ""
        words = WORDS.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)} if len(words) < 2000 else range(len(words))
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert (row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row["base_failed"] and row["kept"])


def _brute_losses(texts, order=6):
    """For each text, the sum of the losses of its n-grams, by a modified Kneser-Ney model in plain Python."""
    grams = [[t[i : i + order] for i in range(len(t) - order + 1)] for t in (t.encode() for t in texts)]
    levels = [{g: n - 1 for g, n in Counter(g for own in grams for g in set(own)).items()}]
    for _ in range(order - 1):
        shorter = Counter(g[1:] for g, n in levels[-1].items() if n)
        levels.append({g[1:]: shorter[g[1:]] for g in levels[-1]})
    chances = {b"": 1 / 256}
    for level in reversed(levels):
        n = [max(1, sum(x == k for x in level.values())) for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        taken = [0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0), 0.9 * k) for k in (1, 2, 3))]
        total, rest = Counter(), Counter()
        for g, x in level.items():
            total[g[:-1]] += x
            rest[g[:-1]] += taken[min(x, 3)]
        chances = {g: (x - taken[min(x, 3)] + rest[g[:-1]] * chances[g[1:]]) / total[g[:-1]] if total[g[:-1]] else chances[g[1:]] for g, x in level.items()}
    return [(sum(-math.log(chances[g]) for g in own), len(own)) for own in grams]


def test_perplexity_equals_plain_model(spark):
    rng = random.Random(4)
    words = ["stock", "count", "\u0441\u043a\u043b\u0430\u0434", "\u5e93\u5b58\u76d8\u70b9", "bin", "42"]
    texts = [" ".join(rng.choices(words, k=30)) for _ in range(30)] + ["short", ""]
    want = [math.exp(loss / n) if n else None for loss, n in _brute_losses(texts)]
    for held in (0, 100, 1 << 20):  # none, some or all of the model in memory
        got = {r["doc_id"]: r["perplexity"] for r in judge_quality(_table(spark, texts), held=held).collect()}
        assert [got[k] for k in range(len(texts))] == pytest.approx(want)


def test_scrambled_cyrillic_is_rejected(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("\u0430\u0431\u0432\u0433\u0434\u0435\u0436\u0437\u0438\u043a\u043b\u043c\u043d\u043e\u043f\u0440\u0441\u0442", k=6)) for _ in range(60)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(100)]
    # made-up garbled texts: the same letters in any order
    texts += ["".join(rng.sample(t, len(t))) for t in texts[:5]]
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(_table(spark, texts)).collect()}
    assert kept == {k: k < 100 for k in range(105)}


def test_held_out_languages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("text is not null and lang is not null and length(text) > 200")
    classify = language_classifier(fit_dictionaries(docs.where("doc_id % 2 = 0")))
    found = docs.where("doc_id % 2 = 1").select("lang", classify("text").alias("found")).select("lang", "found.*").collect()
    assert sum(r[0] == r[1] for r in found) >= 0.9 * len(found) > 0
    odd = _table(spark, [None, "", "123"]).select(classify("text").alias("r")).select("r.*").collect()
    assert [tuple(r) for r in odd] == [("und", 0.0, False)] * 3


def test_signs_are_no_letters(spark):
    signs = spark.createDataFrame([("\u00bd",), ("12 \u00b2",), ("_ \u2167",), ("",), (None,)], "text string")
    classify = language_classifier({"en": b"some words", "de": b"einige Worte"})
    assert [r[0]["lang"] for r in signs.select(classify(signs["text"])).collect()] == ["und"] * 5


def test_likeness_prefers_wanted_texts(spark):
    rng = random.Random(2)
    good, bad = [f"g{k}" for k in range(30)], [f"b{k}" for k in range(30)]
    texts = [" ".join(rng.choices(good if k % 2 else bad, k=50)) for k in range(200)] + [None]
    docs = _table(spark, texts)
    scores = {r["doc_id"]: r["score"] for r in score_likeness(docs, docs.where("doc_id % 2 = 1 and doc_id < 100")).collect()}
    assert min(scores[k] for k in range(101, 200, 2)) > max(scores[k] for k in range(100, 200, 2))
    assert scores[200] is None


def test_text_keys_are_digests(spark):
    row = near_duplicates(_table(spark, ["a b c"])).first()
    assert row["text_key"] == hashlib.md5(b"a b c").hexdigest()
