"""Page archives, URL rules and embedding duplicates against brute force, on rows made up here."""

import base64
import gzip
import hashlib
import math

import numpy as np

from stocktake.llm.embeddings import near_embeddings
from stocktake.llm.url_rules import Rule, filter_urls
from stocktake.llm.warc import read_archives, write_archives

PAGES = "page_id long, url string, html string, verdict string"


def test_url_rules(spark):
    urls = [None, "", "no address", "x://A.ORG", "x://EXAMPLE.org/ES/", "x://a.example.org/es/?q", "x://badexample.org/es/", "x://ads-track.net/1", "x://m.shop.com/ads/7#top", "x://ads-track.net/1"]
    pages = spark.createDataFrame([(k, u, "", "extra") for k, u in enumerate(urls)], PAGES)
    rules = [Rule("org/", "allow"), Rule("example.org/es/", "block"), Rule("*/ads/*", "block"), Rule("*.ads-track.*", "block")]
    got = {r["page_id"]: tuple(r)[1:] for r in filter_urls(pages, rules).collect()}
    assert got[0] == got[1] == got[2] == ("", "", None, "allow", None)
    assert got[3] == ("a.org", "", None, "allow", None)
    assert got[4] == ("example.org", "/ES/", "org/", "allow", None)
    assert got[5] == ("a.example.org", "/es/", "example.org/es/", "block", None)
    assert got[6] == ("badexample.org", "/es/", "org/", "allow", None)
    assert got[7] == got[9] == ("ads-track.net", "/1", None, "block", "*.ads-track.*")
    assert got[8] == ("m.shop.com", "/ads/7", None, "block", "*/ads/*")


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>\u00e9</p>", None, "", "<p>\u00e9</p>", "x" * 300_000, "WARC/1.1\r\n\r\nWARC/1.1"]
    pages = spark.createDataFrame([(k, f"http://a.example/\u00e9 {k}" if k else None, h, "extra") for k, h in enumerate(html)], PAGES)
    index = write_archives(pages, str(tmp_path))
    got = {r["page_id"]: r for r in read_archives(index).collect()}
    for k, h in enumerate(html):
        data = (h or "").encode()
        assert got[k]["payload_bytes"] == len(data)
        assert got[k]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        response = max(i for i, other in enumerate(html) if (other or "") == (h or ""))
        assert (got[k]["record_type"], got[k]["refers_to"]) == (("response", None) if response == k else ("revisit", response))
        assert got[k]["payload"] == (data if response == k else None)
    assert read_archives(index.where("page_id = 4")).count() == 1
    assert all(gzip.decompress(p.read_bytes()).startswith(b"WARC/1.1\r\n") for p in tmp_path.glob("*.warc.gz"))
    assert read_archives(write_archives(pages.limit(0), str(tmp_path))).count() == 0


def test_near_embeddings(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    x = (centres[rng.integers(0, 30, 400)] + rng.normal(scale=0.25, size=(400, 16))).tolist()
    x += [x[0], x[0], None, [], [0.0] * 16, [math.nan] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    vectors = spark.createDataFrame([(k, v, 1) for k, v in enumerate(x)], "vec_id long, embedding array<double>, links int")
    part = list(range(len(x)))
    links = [0] * len(x)
    sound = [v is not None and all(c is not None and math.isfinite(c) for c in v) and any(v) for v in x]
    for i in range(len(x)):
        for j in range(i):
            if sound[i] and sound[j] and len(x[i]) == len(x[j]) and np.dot(x[i], x[j]) >= 0.9 * np.linalg.norm(x[i]) * np.linalg.norm(x[j]):
                links[i] += 1
                links[j] += 1
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    got = near_embeddings(vectors, block_size=100)
    assert sorted(map(tuple, got.collect())) == [(k, links[k], part[k], part[k] == k) for k in range(len(x))]
    assert near_embeddings(vectors.limit(0)).count() == 0
