"""Near-duplicate groups against a comparison of all pairs. The texts are made up for the tests."""

import random

from tillroll.llm.components import connected_components
from tillroll.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def brute_force(rows, size):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        runs = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)] or ([tuple(words)] if words else [])
        sets[doc_id] = set(runs)
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if b < a and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(s), group[d]) for d, s in sets.items()}


def test_groups_equal_all_pairs_within_a_large_group_of_near_copies(spark):
    draw = random.Random(5)
    base = [f"w{draw.randrange(900)}" for _ in range(120)]
    rows = [(1000, " ".join(base)), (1001, None), (1002, ""), (1003, " \n"), (1004, "one"), (1005, "ONE"), (1006, "x y z")]
    for i in range(150):
        words = list(base)
        for _ in range(draw.randrange(12)):
            words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, 2)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)


def test_dropping_keeps_columns_and_rows_without_id(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(1, text, "k"), (2, text, None), (None, text, "n"), (3, None, "m")],
                                 "doc_id long, text string, kept string")
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.kept) for r in left.collect()) == [(0, "n"), (1, "k"), (3, "m")]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (100, 100)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 100: 90}
