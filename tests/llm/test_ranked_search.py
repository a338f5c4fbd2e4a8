"""Ranked search against scoring every pair. The texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import tillroll.llm.ranked_search as search
from tillroll.llm.ranked_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(items, docs, k=10):
    held = [(d, Counter(terms_of(t))) for d, t in docs if d is not None]
    filled, total = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item in {i for i, _ in items}:
        wanted = {t for i, text in items if i == item for t in terms_of(text)}
        scores = []
        for d, c in held:
            m = 10 + 90 * sum(c.values()) * filled // max(total, 1)
            scores.append((-sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                                for t in wanted if t in c), d))
        out += [(item, r + 1, d, -s) for r, (s, d) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])]
    return sorted(out, key=str)


def tables(spark):
    draw = random.Random(4)
    text = lambda n: " ".join(f"t{int(draw.paretovariate(0.6))}" for _ in range(n))
    docs = [(i, text(draw.randrange(1, 60))) for i in range(700)]
    docs += [(1000 + i, docs[i][1]) for i in range(0, 200, 7)] + [(2000, None), (2001, ""), (2002, "... --"), (None, "t1 t2"), (3, "T1 t1_t2"),
                                                                  (2003, "é t1É Ünï " * 3), (2004, text(60_000)), (2005, "x" * 90_000)]
    items = [(i, text(12)) for i in range(40)] + [(50, "É T1é absent"), (51, None), (52, "!"), (53, "absent"), (3, "t9"), (None, "t5 t5 t7")]
    return items, docs


def ranked(spark, items, docs, k=10):
    got = ranked_documents(spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, score int"),
                           spark.createDataFrame([(*d, "r") for d in docs], "doc_id long, text string, rank string").repartition(5), k)
    return sorted(map(tuple, got.collect()), key=str)


def test_equals_scoring_every_pair(spark, monkeypatch):
    items, docs = tables(spark)
    want = brute_force(items, docs)
    assert len(want) > 350
    assert ranked(spark, items, docs) == want
    monkeypatch.setattr(search, "ITEM_TERMS", 100)
    monkeypatch.setattr(search, "CELLS", 2000)
    assert ranked(spark, items, docs, 3) == brute_force(items, docs, 3)


def test_empty_tables(spark):
    items, docs = tables(spark)
    assert ranked(spark, [(1, None)], docs[:5]) == ranked(spark, items[:3], [(1, None)]) == []
    none = spark.createDataFrame([], "doc_id long, text string")
    assert ranked_documents(spark.createDataFrame(items, "item_id long, text string"), none).count() == 0
