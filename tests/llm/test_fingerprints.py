"""Fingerprint groups against a comparison of all pairs. The texts are made up for the tests."""

import random
import re
from itertools import combinations

from xxhash import xxh64_intdigest

from tillroll.llm.fingerprints import covering_masks, fingerprint_groups, shared_keys


def plain_fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))]
    codes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << i for i in range(64) if 2 * sum(c >> i & 1 for c in codes) > len(codes))


def brute_force(rows, radius=4):
    prints = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return sorted((d, f"{p:016x}", least[g]) for (d, _), p, g in zip(rows, prints, group))


def near_copies():
    draw = random.Random(8)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "One"), (904, "one"), (905, "ONE two É"), (906, "one two É"), (907, "x " * 60_000),
            (903, "a text under an id that is taken"), (904, "one"), (908, "İ K")]
    for base in range(4):
        words = [f"w{draw.randrange(900)}" for _ in range(400)]
        for i in range(60):
            copy = list(words)
            for _ in range(draw.randrange(3 + base)):
                copy[draw.randrange(len(copy))] = f"new{draw.randrange(10**6)}"
            rows.append((100 * base + i, " ".join(copy)))
    return rows


def test_groups_equal_all_pairs_with_and_without_large_buckets(spark):
    rows = near_copies()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, fingerprint string, key int")
    want = brute_force(rows)
    assert 5 < len({c for _, _, c in want}) < len(rows) - 50
    assert sorted(map(tuple, fingerprint_groups(docs).collect())) == want
    assert sorted(map(tuple, fingerprint_groups(docs, bucket=10).collect())) == want


def test_some_mask_leaves_out_any_bits_within_the_radius():
    draw = random.Random(3)
    for radius in (1, 4):
        for seed in (0, 1):
            masks = covering_masks(radius, seed)
            assert len(masks) == 2 ** (radius + 1) - 1
            for _ in range(3000):
                bits = sum(1 << i for i in draw.sample(range(64), radius))
                assert any(m & bits == 0 for m in masks)


def test_empty_table_and_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a"), (None, None)], "doc_id long, text string")
    assert fingerprint_groups(docs).count() == 0


def test_nothing_that_grows_with_the_corpus_is_broadcast(spark):
    dealt = spark.range(1000).selectExpr("id AS fingerprint", "id % 700 AS key")
    docs = spark.range(60).selectExpr("id AS doc_id", "concat('text number ', id % 40) AS text")
    for found, rows in ((shared_keys(dealt), 600), (fingerprint_groups(docs), 60)):
        assert len(found.collect()) == rows
        assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
