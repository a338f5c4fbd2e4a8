"""Fill-in-the-middle texts against a plain Python version. The texts are made up for the tests."""

import hashlib
import re

from tillroll.llm.fill_in_middle import fill_in_middle, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD = ["", None, " ", "\n\t ", "one", " one", "one  two ", "é🙂 ñ x y", "a <S> b", "a < S > b <", "<P", "word " * 5000, "long" * 40_000,
       " ".join(f"w{i}é" for i in range(70_000)), "x\0y z", "same text twice", "same text twice"]


def expected(doc_id, text, seed=42):
    text, units = text or "", UNIT.findall(text or "")
    h = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(h[8 * i:8 * i + 8], 16) for i in range(4)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    if text == "" or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b, c = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(a), len(b), f"<S>{c}<P>{a}<M>{b}"
    return len(units), "psm", len(a), len(b), f"<P>{a}<S>{c}<M>{b}"


def test_equals_plain_version_and_restores_texts(spark):
    rows = [(i, ODD[i % len(ODD)], "form") for i in range(12 * len(ODD))] + [(None, "no id at all", None), (5, ODD[5], "form")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    got = fill_in_middle(docs).withColumn("back", restored("output", "form")).collect()
    assert sorted(map(str, (tuple(r)[:6] for r in got))) == sorted(str((d, *expected(d, t))) for d, t, _ in rows)
    texts = {d: t or "" for d, t, _ in rows}
    assert all(r.back == texts[r.doc_id] for r in got)
    assert {r.form for r in got} == {"plain", "spm", "psm"}


def test_empty_table_and_other_shares(spark):
    docs = spark.createDataFrame([(i, "a b c d") for i in range(20)], "doc_id long, text string")
    assert fill_in_middle(docs.limit(0)).count() == 0
    assert {r.form for r in fill_in_middle(docs, percent=100, suffix_first_percent=0).collect()} == {"psm"}
    assert {r.form for r in fill_in_middle(docs, percent=0).collect()} == {"plain"}
