"""Quality rules: how far a document's make-up diverges from its language's usual make-up.

Two histograms describe a document: its characters by class, and its words by
common function word ("the", "of", ... or none of them). Reference histograms
come from the whole corpus, one pair per language. A text of unknown language is held
against each of them, and the closest one counts. Languages without a list of common
words are judged by their characters alone.

The Jensen-Shannon distance (0 equal, 1 disjoint) between a document and its
reference rises for shouted, symbol-ridden or tabular text and for word lists.
Short documents have noisy histograms, so the distance is judged only from a
minimum number of words on.

Words are runs of characters other than ASCII white space; a common word counts
where it stands alone in lower case, in the document as in the reference.

Plain rules come first: too few words, or too large a share of words that stand
in repeated three-word runs, reject a document outright.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import slices, texts_of
from tillroll.llm.documents import read_documents

SYMBOLS = [ord(c) for c in "#*$%&|<>"]
SPACES = [9, 10, 11, 12, 13, 32]

# Frequent function words by language.
COMMON_WORDS = {
    "en": "the of and to in is that it for as with was on be by at are this from or an a he not which",
    "fr": "le la de et les des en un une du que est pour dans qui par sur au plus pas il elle ce ne se",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an dass er",
    "es": "de la que el en y a los del se las por un para con no una su al lo como más o pero es",
}
# Character classes: lower case, upper case, digit, white space, sentence punctuation, other ASCII.
# Bytes above 127 (letters with accents, other scripts) form a class of their own.
CLASSES = np.full(256, 5, np.int64)
CLASSES[SPACES] = 3
CLASSES[[ord(c) for c in ".,;:'\"?!()-"]] = 4
CLASSES[ord("a"):ord("z") + 1] = 0
CLASSES[ord("A"):ord("Z") + 1] = 1
CLASSES[ord("0"):ord("9") + 1] = 2
CLASSES[128:] = 6
N_CLASSES = 7
_LISTS = {lang: words.encode().split() for lang, words in COMMON_WORDS.items()}
# Values of lang that name no language.
UNNAMED = {None, "", "und", "mul", "zxx"}
# A text that names no language adds to the reference of the one whose common words make up most of
# it, and at least this share; texts mostly in other scripts share a reference of their own.
LEAST_COMMON_PERCENT = 10
OTHER_SCRIPTS = "other scripts"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# A histogram is judged from so many words on, and rejected above so much distance.
MIN_WORDS_FOR_CHARS, MAX_CHAR_DISTANCE = 50, 0.25
MIN_WORDS_FOR_COMMON, MAX_COMMON_DISTANCE = 100, 0.3


def byte_counts(raw: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(raw, np.uint8), minlength=256)


def char_histogram(each: np.ndarray) -> np.ndarray:
    """Characters by class, from the counts of each byte value."""
    return np.bincount(CLASSES, weights=each, minlength=N_CLASSES)


def word_histogram(counts: Counter, total: int, lang: str) -> np.ndarray:
    """Counts of the language's common words, and last the count of all other words."""
    known = [counts[w] for w in _LISTS.get(lang, ())]
    return np.array([*known, total - sum(known)], float)


def likely_language(each: np.ndarray, counts: Counter, total: int) -> str | None:
    """The reference that a text without a named language adds to, if any."""
    common, lang = max((sum(counts[w] for w in known), lang) for lang, known in _LISTS.items())
    if total and 100 * common >= LEAST_COMMON_PERCENT * total:
        return lang
    return OTHER_SCRIPTS if 2 * each[128:].sum() > each.sum() else None


def js_distance(a: np.ndarray, b: np.ndarray) -> float:
    """Jensen-Shannon distance with base 2; 0 if either side is empty."""
    if not a.sum() or not b.sum():
        return 0.0
    p, q = a / a.sum(), b / b.sum()
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        half = [np.where(x > 0, x * np.log2(x / m), 0).sum() for x in (p, q)]
    return float(np.sqrt(max(0.0, sum(half) / 2)))


def language_references(docs: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Reference histograms over every document: language -> (characters, common words).

    Tasks add up their own texts; only one row per language and histogram entry
    (a few hundred numbers) reaches the driver.
    """
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chars: dict[str, np.ndarray] = {}
        words: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(texts_of(batch).to_pylist(), batch.column("lang").to_pylist()):
                raw = text.encode()
                found = raw.split()
                each, counts = byte_counts(raw), Counter(found)
                name = likely_language(each, counts, len(found)) if lang in UNNAMED else lang
                if name is not None:
                    c, w = char_histogram(each), word_histogram(counts, len(found), name)
                    chars[name] = chars[name] + c if name in chars else c
                    words[name] = words[name] + w if name in words else w
        rows = [(name, part, i, float(n)) for part, side in enumerate((chars, words))
                for name, h in side.items() for i, n in enumerate(h)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["name", "part", "entry", "n"])

    found = (docs.select("text", _lang(docs)).mapInArrow(totals, "name string, part long, entry long, n double")
             .groupBy("name", "part", "entry").agg(F.sum("n").alias("n")).collect())
    out = {name: (np.zeros(N_CLASSES), np.zeros(len(_LISTS.get(name, ())) + 1)) for name in sorted({r["name"] for r in found})}
    for r in found:
        out[r["name"]][r["part"]][r["entry"]] = r["n"]
    return out


def _lang(docs: DataFrame):
    return docs["lang"].cast("string").alias("lang") if "lang" in docs.columns else F.lit(None).cast("string").alias("lang")


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a three-word run found at least twice in the text."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    often = {r for r, n in Counter(runs).items() if n > 1}
    total, covered = 0, 0
    for i, run in enumerate(runs):
        if run in often:
            total += i + 3 - max(covered, i)
            covered = i + 3
    return total


def repeated_lines(raw: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def distances(each: np.ndarray, words: list[bytes], lang: str | None,
              references: dict[str, tuple[np.ndarray, np.ndarray]]) -> tuple[float, float]:
    """Character and common-word distance to the text's language, or to the closest one if ``lang`` has no word list."""
    chars, counts = char_histogram(each), Counter(words)
    found = [(js_distance(chars, references[name][0]), js_distance(word_histogram(counts, len(words), name), references[name][1]))
             for name in ([lang] if lang in COMMON_WORDS else references)]
    judged = len(words) >= MIN_WORDS_FOR_COMMON
    return min(found, key=lambda d: (max(d[0] / MAX_CHAR_DISTANCE, judged * d[1] / MAX_COMMON_DISTANCE), d), default=(0.0, 0.0))


def measure(text: str, lang: str | None, references: dict[str, tuple[np.ndarray, np.ndarray]]) -> tuple:
    """The values named in ``MEASURES`` for one text."""
    raw = text.encode()
    words, each = raw.split(), byte_counts(raw)
    n, repeats = len(words), repeated_words(words)
    failed = n < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * n
    chars, common = distances(each, words, lang, references)
    far = (n >= MIN_WORDS_FOR_CHARS and chars > MAX_CHAR_DISTANCE
           or n >= MIN_WORDS_FOR_COMMON and common > MAX_COMMON_DISTANCE)
    return (n, len(text) - int(each[SPACES].sum()), int(each[SYMBOLS].sum()), repeated_lines(raw), repeats, failed,
            chars, common, not failed and not far)


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, char_distance double, word_distance double, kept boolean")


def judge(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, its measures and the verdict ``kept``.

    A NULL text counts as empty and is rejected for having too few words. A NULL
    or unknown ``lang``, or none at all, is held against the reference of each
    language, and the closest counts. Repeated rows are judged alike, one by one. Other columns are ignored,
    and an empty table gives an empty result.
    """
    references = language_references(docs)
    names = [x.split()[0] for x in MEASURES.split(", ")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [measure(t, lang, references)
                         for t, lang in zip(texts_of(part).to_pylist(), part.column("lang").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, zip(*found))], ["doc_id", *names])

    return docs.select(F.col("doc_id").cast("long"), "text", _lang(docs)).mapInArrow(rows, "doc_id long, " + MEASURES)


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns as they were."""
    references = language_references(docs)
    at = docs.columns.index("lang") if "lang" in docs.columns else None

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(at).to_pylist() if at is not None else [None] * batch.num_rows
            yield batch.filter(pa.array([measure(t, lang, references)[-1]
                                         for t, lang in zip(texts_of(batch).to_pylist(), langs)], pa.bool_()))

    return docs.mapInArrow(passing, docs.schema)


def document_quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document of the corpus by the quality rules."""
    return judge(read_documents(spark, root))
