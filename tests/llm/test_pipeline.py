"""The corpus pipeline on the smallest tables, with copies, a benchmark passage and credentials made up for the test."""

from itertools import combinations

from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from tillroll.llm.documents import read_documents, stored
from tillroll.llm.quality_rules import drop_low_quality
from tillroll.llm.secrets import MASK
from tillroll.sources.tables import read_table


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))}


def test_each_stage_works_on_what_the_one_before_kept(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    given = read_documents(spark, root)
    good = [r for r in drop_low_quality(given).orderBy("doc_id").collect() if len(r.text) > 600][:3]
    item = read_table(spark, root, "benchmark").orderBy(F.desc(F.length("text"))).first().text
    planted = [(900_001, good[0].text + " end", good[0]), (900_002, f"{good[1].text} {item} {' '.join(reversed(good[1].text.split()))}", good[1]),
               (900_003, "Some other words in front: " + " ".join(reversed(good[2].text.split())) + " password = 'abcd12345678'", good[2])]
    docs = stored(given.union(spark.createDataFrame([(i, t, r.lang, r.source, len(t)) for i, t, r in planted], given.schema)), "documents")
    kept = {}
    for name, stage in STAGES:
        before, docs = docs, stored(stage(spark, docs, root), "stage")
        kept[name] = {r.doc_id: r for r in docs.collect()}
        assert docs.count() == len(kept[name]) and set(kept[name]) <= {r.doc_id for r in before.select("doc_id").collect()}
        assert name == "tokens" or docs.columns == given.columns
    assert {900_001, 900_002, 900_003} <= set(kept["quality rules"])
    assert 900_001 not in kept["near duplicates"] and good[0].doc_id in kept["near duplicates"]
    assert 900_002 not in kept["benchmark decontamination"]
    sets = [shingles(r.text) for r in kept["near duplicates"].values() if r.text and r.text.strip()]
    assert not any(100 * len(a & b) >= 80 * len(a | b) for a, b in combinations(sets, 2))
    text = kept["secret scan"][900_003].text
    assert "abcd12345678" not in text and MASK in text
    assert set(kept["tokens"]) == set(kept["secret scan"]) == set(kept["benchmark decontamination"])
