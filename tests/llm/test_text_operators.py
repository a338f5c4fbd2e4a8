"""Corpus operators against plain Python versions. All texts, credentials included, are made up for the tests."""

import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tillroll.llm.bpe import read_tokenizer, round_trip, worker_codec
from tillroll.llm.decontamination import benchmark_matches
from tillroll.llm.licenses import TEMPLATES, license_matches
from tillroll.llm.quality_model import QualityModel, describe, fit, score
from tillroll.llm.quality_rules import COMMON_WORDS, drop_low_quality, judge
from tillroll.llm.resharding import least_cost_flow, read_shards, reshard, with_slots, write_shards
from tillroll.llm.secrets import RULES, Rule, mask_secrets, scan_versions
from tillroll.llm.token_blocks import CHECKPOINT_STEPS, LANES, decode_from, decode_ids, encode_ids, read_token_blocks, write_token_blocks
from tillroll.sources.tables import new_run_dir

SCHEMA = "doc_id long, text string"


def words(n, seed=0, stem="w"):
    draw = random.Random(seed)
    return [f"{stem}{draw.randrange(5000)}" for _ in range(n)]


def test_secret_spans_count_code_points_and_repeat_per_path(spark):
    hidden = "é🙂 password = 'abcd12345' token:short AKIA" + "Q" * 12 + " " + "0f" * 20
    rows = [("a", hidden), ("b", hidden), ("c", None), (None, "api_key=zzzzzzzzz"), ("d", "nothing here")]
    ledger = new_run_dir(spark, "ledger")
    found = {r.path: [(s.kind, s.start, s.end) for s in r.found] for r in scan_versions(
        spark.createDataFrame(rows, "path string, text string"), ledger).collect()}
    places = [(k, m.start(), m.end()) for k, p in (("assign", r"password = 'abcd12345"), ("access", "AKIAQ+"), ("hex", "(0f){20}"))
              for m in re.finditer(p, hidden)]
    assert found["a"] == found["b"] == places and found["c"] == found["d"] == [] and found[None] == [("assign", 0, 17)]

    before = spark.read.parquet(ledger).count()
    scan_versions(spark.createDataFrame(rows, "path string, text string"), ledger).count()
    assert spark.read.parquet(ledger).count() == before == 4 * len(RULES)
    newer = (*RULES, Rule("word", 1, "nothing"))
    again = scan_versions(spark.createDataFrame(rows, "path string, text string"), ledger, newer)
    assert {r.path: len(r.found) for r in again.collect()}["d"] == 1
    assert spark.read.parquet(ledger).count() == before + 4


def test_masking_leaves_clean_rows_and_clashing_columns_alone(spark):
    docs = spark.createDataFrame([(1, "x token=abcdefgh12 y", 20, "f"), (2, "clean", 99, "g"), (3, None, None, None)],
                                 "doc_id long, text string, n_chars int, found string")
    got = {r.doc_id: tuple(r)[1:] for r in mask_secrets(docs).collect()}
    assert got == {1: ("x [secret] y", 12, "f"), 2: ("clean", 99, "g"), 3: (None, None, None)}


def test_encoding_and_decoding_equal_the_library(spark):
    draw = random.Random(2)
    parts = ["a", "ing", " ", "  ", "\n", "'s", "12", "é", "日本", "🙂", "<|endoftext|>", "aaaa", " ", " .", "\x85"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(30))) for _ in range(2000)] + ["", "ab" * 5000, " " * 400]
    library = Tokenizer.from_str(read_tokenizer())
    codec, encode = worker_codec(read_tokenizer())
    ids, counts = encode(pa.array(texts))
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == want
    assert [x.decode() for x in codec.decode(ids, counts)] == [library.decode(i, skip_special_tokens=False) for i in want]

    got = round_trip(spark.createDataFrame([(7, "Hello there"), (8, None)], SCHEMA), read_tokenizer()).collect()
    digits = ",".join(map(str, library.encode("Hello there").ids))
    assert [(r.doc_id, r.n_tokens) for r in got] == [(7, 2), (8, 0)]
    assert got[0].ids_sha256 == hashlib.sha256(digits.encode()).hexdigest()
    assert got[0].decoded_sha256 == hashlib.sha256(b"Hello there").hexdigest()


def test_coder_round_trip_and_start_from_a_checkpoint():
    freq = np.array([2**20 - 1006, *[1] * 1000, 6])
    slots = np.repeat(np.arange(len(freq)), freq)
    ids = np.random.default_rng(1).choice(len(freq), LANES * CHECKPOINT_STEPS * 2 + 17, p=freq / freq.sum())
    payload, states, points = encode_ids(ids, freq)
    assert (decode_ids(payload, states, len(ids), freq, slots) == ids).all()
    start = LANES * CHECKPOINT_STEPS
    assert (decode_from(payload, points, 0, len(ids) - start, freq, slots) == ids[start:]).all()


def test_token_blocks_are_in_document_order(spark):
    rows = [(i * 7 % 50, " ".join(words(i, i))) for i in range(50)] + [(60, None)]
    path = new_run_dir(spark, "blocks")
    write_token_blocks(spark.createDataFrame(rows, SCHEMA), path, read_tokenizer())
    library, at = Tokenizer.from_str(read_tokenizer()), 0
    got = {r.doc_id: tuple(r)[1:] for r in read_token_blocks(spark, path).collect()}
    for doc_id, text in sorted(rows):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[doc_id] == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


def test_resharding_moves_the_fewest_bytes_and_evens_sizes(spark):
    flow = least_cost_flow([9, 1, 5], [5, 5, 5], 1.0 - np.eye(3))
    assert flow.trace() == 11 and (flow.sum(0) == 5).all() and (flow.sum(1) == [9, 1, 5]).all()
    path = new_run_dir(spark, "shards")
    rows = [(i, "x" * (i * 37 % 900)) for i in range(600)] + [(None, None)] * 3
    write_shards(spark.createDataFrame(rows, SCHEMA), path, shards=5, file_bytes=20_000)
    reshard(spark, path, [1, 1, 2, 1, 1, 1, 1])
    got = with_slots(read_shards(spark, path).selectExpr("*", "crc32(text) AS text_crc32")).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in got) == sorted((d or -1, t or "") for d, t in rows)
    share = sum(r.size for r in got) / 8
    for shard in range(7):
        mine = [r for r in got if r.shard == shard]
        assert abs(sum(r.size for r in mine) - share * (1 + (shard == 2))) < 1500
        assert sorted(r.slot for r in mine) == list(range(len(mine)))


def test_benchmark_items_and_licenses_are_found_in_place(spark):
    item, clean = " ".join(words(30, 1, "b")), words(200, 2)
    close = item.split()
    close[-1] = "other"
    docs = spark.createDataFrame([(1, " ".join([*clean[:50], item.upper(), *clean[50:]])), (2, " ".join(clean)), (3, None),
                                  (4, " ".join(close)), (5, "Released under the MIT License."), (None, item)], SCHEMA)
    found = benchmark_matches(docs, spark.createDataFrame([(9, item), (10, None), (11, "")], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.start_word, r.similarity == 1) for r in found.collect()) == [(1, 9, 50, True), (4, 9, 0, False)]
    stated = license_matches(docs, spark.createDataFrame(TEMPLATES, "license string, text string"))
    assert [tuple(r) for r in stated.collect()] == [(5, "MIT", 1.0)]


def test_notices_of_a_few_words_are_found_word_for_word(spark):
    docs = spark.createDataFrame([(1, " ".join(words(40, 1)) + "\nAll rights reserved."), (2, "all rights are reserved"), (3, "ALL RIGHTS RESERVED"),
                                  (4, "reserved all rights"), (5, "all"), (6, None)], SCHEMA)
    stated = license_matches(docs, spark.createDataFrame(TEMPLATES, "license string, text string"))
    assert sorted(tuple(r) for r in stated.collect()) == [(1, "All rights reserved", 1.0), (3, "All rights reserved", 1.0)]


def test_quality_measures_against_their_definitions(spark):
    text = " ".join(words(60, 7)) + "\na b c x a b c\n\nline\nline\n# $"
    got = {r.doc_id: r for r in judge(spark.createDataFrame([(1, text), (2, None)], SCHEMA)).collect()}
    r = got[1]
    assert (r.n_words, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (71, 2, 1, 6, False)
    assert r.word_chars == len(re.sub(r"\s", "", text)) and got[2].base_failed and not got[2].kept


def test_clean_texts_of_unknown_language_are_kept(spark):
    common = {**COMMON_WORDS, "ru": "и в не на что с по как это он"}

    def prose(lang, seed):
        draw, letters = random.Random(seed), "абвгдежзиклмн" if lang == "ru" else "abdegiklmnorstu"
        return " ".join(draw.choice(common[lang].split()) if draw.random() < 0.4 else "".join(draw.choices(letters, k=6)) for _ in range(300))

    named = [(i, prose(lang, i), lang) for i, lang in enumerate(["en"] * 60 + ["fr", "de", "es", "ru"] * 5)]
    unnamed = [(100 + i, prose(lang, 100 + i), None) for i, lang in enumerate(common)]
    bad = [(200, " ".join(words(300, 8)).upper() + " #$%" * 100, None), (201, " ".join(words(300, 9, "word")), "en")]
    docs = spark.createDataFrame([*named, *unnamed, *bad], SCHEMA + ", lang string")
    assert {r.doc_id for r in judge(docs).collect() if not r.kept} == {200, 201}
    assert drop_low_quality(docs.drop("lang").filter("doc_id < 200")).count() == len(named) + len(unnamed)


def test_classifier_learns_from_positives_and_unlabelled(spark):
    good = [" ".join(words(80, i)) + "." for i in range(300)]
    bad = [" ".join(w.upper() + "!!" for w in words(80, i)) for i in range(1000, 1060)]
    features = np.array([describe(t) for t in good + bad])
    model = fit(features, np.arange(360) < 300, prior=300 / 360)
    fresh = [" ".join(words(80, 5000)) + ".", " ".join(w.upper() + "!!" for w in words(80, 5001))]
    scores = model.scores(np.array([describe(t) for t in fresh]))
    assert scores[0] > 0.8 and scores[1] < 0.3
    rows = score(spark.createDataFrame([(1, None), (2, "")], SCHEMA), model).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert isinstance(model, QualityModel)
