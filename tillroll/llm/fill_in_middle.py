"""Fill-in-the-middle training texts.

A text is cut at two random ranks between its units (a word with the white space
before it, or white space at the end) and its parts are put in another order, so a
model learns to write what stands between two given parts.

Each text has a skip list over its units. The lowest lane has a node per unit, each
lane above one node for every 16 below, and every node carries its width in units and
in code points. Going down from the top lane, a cut adds up the widths that it passes
and so reaches its rank, and with it the code point to cut at, in a few steps for a
text of any length. All lists of a batch are gone through at the same time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.arrays import slices, texts_of
from tillroll.llm.documents import read_documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FAN = 16
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
Lane = tuple[np.ndarray, np.ndarray, np.ndarray]


def unit_widths(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points in each unit of all texts, end to end, and the units per text."""
    values = texts.cast(pa.binary()).to_pylist()
    text_ends = np.cumsum([len(v) for v in values], dtype=np.int64)
    raw = np.frombuffer(b"".join(values), np.uint8)
    space = SPACE[raw]
    last = np.zeros(len(raw), bool)
    last[:-1] = ~space[:-1] & space[1:]
    last[text_ends[text_ends > 0] - 1] = True
    ends = np.flatnonzero(last)
    chars = np.cumsum((raw & 0xC0) != 0x80)[ends]
    return np.diff(chars, prepend=0), np.diff(np.searchsorted(ends, text_ends), prepend=0)


def skip_lists(chars: np.ndarray, counts: np.ndarray) -> list[Lane]:
    """The lanes of one skip list per text, top lane first: units and code points per node, and nodes per text."""
    lanes = [(np.ones(len(chars), np.int64), chars, counts)]
    while len(counts) and counts.max() > FAN:
        units, chars, counts = lanes[0]
        above = -(-counts // FAN)
        ends = np.cumsum(above)
        step = np.arange(int(ends[-1])) - np.repeat(ends - above, above)
        firsts = np.repeat(np.cumsum(counts) - counts, above) + FAN * step
        lanes.insert(0, (np.add.reduceat(units, firsts), np.add.reduceat(chars, firsts), above))
        counts = above
    return lanes


def chars_before(lanes: list[Lane], ranks: np.ndarray) -> np.ndarray:
    """The code points before the given rank of each text, a rank being a number of units from the start."""
    left, chars, node = ranks.astype(np.int64), np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
    for units, widths, counts in lanes:
        first = np.cumsum(counts) - counts
        node *= FAN
        going = np.flatnonzero(node < counts)
        while len(going):
            at = first[going] + node[going]
            fits = units[at] <= left[going]
            going, at = going[fits], at[fits]
            left[going] -= units[at]
            chars[going] += widths[at]
            node[going] += 1
            going = going[node[going] < counts[going]]
    return chars


@F.arrow_udf(StructType().add("n", "long").add("prefix_chars", "long").add("middle_chars", "long"))
def _cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    out = []
    for part in slices(pa.RecordBatch.from_arrays([text, first, second], ["text", "first", "second"])):
        chars, counts = unit_widths(texts_of(part))
        lanes = skip_lists(chars, counts)
        ranks = [part.column(c).to_numpy() % (counts + 1) for c in ("first", "second")]
        prefix = chars_before(lanes, np.minimum(*ranks))
        both = chars_before(lanes, np.maximum(*ranks))
        out.append(pa.StructArray.from_arrays([pa.array(counts), pa.array(prefix), pa.array(both - prefix)],
                                              ["n", "prefix_chars", "middle_chars"]))
    return pa.chunked_array(out, out[0].type).combine_chunks()


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n (its units), form, prefix_chars, middle_chars, output.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``, the text as it is. About ``percent`` of the texts are cut, of these
    about ``suffix_first_percent`` in the form ``spm``. Draws depend on the seed and the
    doc_id only, so rows that repeat a doc_id and text repeat their result; a NULL
    doc_id draws as an empty one. A NULL text counts as empty. Empty texts, and texts
    in which one of the marks occurs, stay plain; prefix_chars and middle_chars are
    then NULL. Texts may be of any length, and other columns of ``docs`` are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *draws)
    cut = texts.withColumn("cut", _cuts("text", "draw0", "draw1"))
    form = (F.when((F.col("text") == "") | F.col("text").rlike("<[PSM]>") | (F.col("draw2") % 100 >= percent), "plain")
            .when(F.col("draw3") % 100 < suffix_first_percent, "spm").otherwise("psm"))
    prefix_chars, middle_chars = F.col("cut.prefix_chars").cast("int"), F.col("cut.middle_chars").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substr("text", F.lit(1), prefix_chars))
    middle = F.concat(F.lit(MIDDLE), F.substr("text", prefix_chars + 1, middle_chars))
    suffix = F.concat(F.lit(SUFFIX), F.substr("text", prefix_chars + middle_chars + 1))
    return cut.withColumn("form", form).select(
        "doc_id", "cut.n", "form",
        *[F.when(F.col("form") != "plain", F.col(f"cut.{c}")).alias(c) for c in ("prefix_chars", "middle_chars")],
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("text")).alias("output"))


def restored(output: str | Column, form: str | Column) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "<[PSM]>")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def document_fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Cut and reorder the corpus; outputs and the texts restored from them are given by their SHA-256."""
    out = fill_in_middle(read_documents(spark, root))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
