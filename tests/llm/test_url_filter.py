"""The address filter: parts and rules against plain versions, mined rules against all combinations, held-out accuracy."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from labcube.llm import url_filter as uf

# Invented addresses, some deliberately malformed.
ODD = [
    None, "", "no scheme/de/", "://", "https://Example.NET/en/1", "https://example.net", "http://a.example.net/en", "http://a.example.net/en/x?q=/de/",
    "http://badexample.com/de/", "http://x.example.com/de/#a", "http://x.example.com?u=http://b.net/", "http://ÄB.org/fr/é", "http://org/fr/",
    "ftp://net/", "http://x.net#/", "a://b://c.net/", "http://x.org/fr", "http://user@h.net:80/p", "http://\nnet/",
]


def plain(url):
    """Host, path and the longest fitting rule."""
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in uf.RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.text), default=None)
    return host, path, best and best.text, best and best.verdict


def test_parts_and_rules_of_odd_addresses(spark):
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate([*ODD, ODD[4]])], "page_id long, url string, host string, row int")
    found = {r["page_id"]: tuple(r)[1:] for r in uf.judge(pages).collect()}
    assert found == {i: (*plain(u)[:3], plain(u)[3] or "allow") for i, u in enumerate([*ODD, ODD[4]])}
    assert uf.judge(pages.limit(0)).collect() == []


def test_mined_rules_are_all_confident_combinations(spark):
    rng = random.Random(1)
    rows = [(f"u{i}", rng.sample("abcdef", rng.randrange(1, 5)), rng.choice(["block", "allow", "allow"])) for i in range(120)]
    rows = [(u, w, "block" if "a" in w and "b" in w else v) for u, w, v in rows]
    n, together, alone, verdicts = len(rows), Counter(), Counter(), Counter(r[2] for r in rows)
    for _, ws, verdict in rows:
        for k in range(1, len(ws) + 1):
            for some in combinations(sorted(ws), k):
                alone[some] += 1
                together[some, verdict] += 1
    want = {(*s, v): (c / alone[s], c / n) for (s, v), c in together.items()
            if c >= 0.05 * n and c / alone[s] >= 0.8 and c / alone[s] > verdicts[v] / n}
    found = uf.mine(spark.createDataFrame(rows + rows[:40], "url string, words array<string>, verdict string"), 0.05, 1, 0.8)
    assert {(*r["words"], r["verdict"]): (r["confidence"], r["support"]) for r in found.collect()} == want and ("a", "b", "block") in want
    assert {r["word"] in r["words"] for r in uf.index(found).collect()} == {True} and uf.index(found).count() == len(want)


def test_held_out_addresses_follow_the_words_that_labels_share(spark):
    # Made-up sites: those of "bets" are blocked wherever a rule judges them, all others are not.
    rng = random.Random(4)
    pages = []
    for i in range(900):
        bad = rng.random() < 0.3
        site = rng.choice(["free-bets", "bets-now", "m.bets"] if bad else ["news", "garden", "free-news"])
        top = rng.choice(["good" if not bad else "bad", "other"])
        pages.append((i, f"https://{site}{i % 50}.{site}.{top}/{rng.choice(['en', 'de'])}/{i}"))
    rules = (uf.Rule("block", "bad", "/"), uf.Rule("allow", "good", "/"))
    found = uf.judge(spark.createDataFrame(pages, "page_id long, url string"), rules=rules).where(F.col("rule").isNull()).collect()
    right = sum((r["verdict"] == "block") == ("bets" in r["host"]) for r in found)
    assert len(found) > 300 and right / len(found) > 0.98
