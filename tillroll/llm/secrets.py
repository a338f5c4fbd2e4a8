"""Secret scanning with an incremental ledger of text versions.

Every version of a text is addressed by the SHA-256 of its content. The ledger,
a Parquet folder, records which rule versions have been run on which content and
what they found. A scan reads the ledger first and runs only the rules that a
content has not met: copies, renamed files and old versions cost nothing, and a
changed rule is run again by giving it a new version. Findings are then joined
back to every path that holds the content.

Everything is built from DataFrame functions. Positions count code points, from
0, with the end exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.documents import read_documents, stored
from tillroll.sources.tables import new_run_dir, path_exists


@dataclass(frozen=True)
class Rule:
    """Leftmost matches of ``pattern`` that don't overlap; those whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}/{self.version}"


RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 16),
    # The length stands in the pattern as well: runs of these letters are in every text.
    Rule("hex", 1, r"[0-9a-f]{32,}", 0, 32),
    Rule("pem", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]*PRIVATE KEY-----)?"),
)
MASK = "[secret]"


def _matches(text: Column, rule: Rule) -> Column:
    """Each match as (length of the text before it since the last match, its length, its group's length)."""
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    group = whole if not rule.group else F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    rows = F.transform(F.arrays_zip(between.alias("gap"), whole.alias("size"), group.alias("inner")),
                       lambda m: F.struct(m["gap"].alias("gap"), m["size"].alias("size"), m["inner"].alias("inner")))
    return F.when(text.rlike(rule.pattern), F.filter(rows, lambda m: m["size"].isNotNull()))


def _unseen(contents: DataFrame, ledger: DataFrame | None, names: list[str]) -> DataFrame:
    """Contents with the rules (``todo``) that the ledger doesn't have for them."""
    every = F.array(*map(F.lit, names))
    if ledger is None:
        return contents.withColumn("todo", every)
    seen = ledger.filter(F.col("rule").isin(names)).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    return (contents.join(seen, "blob", "left")
            .withColumn("todo", F.array_except(every, F.coalesce("seen", F.array().cast("array<string>"))))
            .filter(F.size("todo") > 0).drop("seen"))


def scan_versions(versions: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the texts of ``versions`` (path, text) and return ``path, blob, found`` for every row.

    ``found`` lists the secrets of the row's text as structs (start, rule_no, kind,
    end), sorted. A NULL text counts as empty; a NULL path is kept like any other,
    and repeated rows each get their findings. Columns other than these two are
    ignored. New contents and rule versions are added to the ledger.
    """
    spark = versions.sparkSession
    names = [r.name for r in rules]
    ledger = spark.read.parquet(ledger_path) if path_exists(spark, ledger_path) else None
    rows = versions.select("path", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    addressed = stored(rows.select("path", "blob"), "versions")
    # Of each unseen content, the row with the smallest path is read again with its text.
    holders = _unseen(addressed.groupBy("blob").agg(F.min("path").alias("path")), ledger, names).alias("h")
    texts = rows.alias("v").join(holders, F.col("v.blob").eqNullSafe(F.col("h.blob")) & F.col("v.path").eqNullSafe(F.col("h.path")))
    scanned = texts.select("h.blob", "todo", *[
        F.when(F.array_contains("todo", r.name), _matches(F.col("text"), r)).alias(f"m{i}") for i, r in enumerate(rules)])
    scanned = stored(scanned.dropDuplicates(["blob"]), "scanned")

    tagged = F.array(*[F.struct(F.lit(i).alias("rule_no"), F.coalesce(f"m{i}", F.array().cast(scanned.schema[f"m{i}"].dataType))
                                .alias("matches")) for i in range(len(rules))])
    each = (scanned.select("blob", F.explode(tagged).alias("r")).select("blob", "r.rule_no", F.posexplode("r.matches").alias("i", "m"))
            .select("blob", "rule_no", "i", "m.*"))
    running = Window.partitionBy("blob", "rule_no").orderBy("i")
    placed = each.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(running).cast("int"))
    least = F.array(*[F.lit(r.least) for r in rules])
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    found = (placed.filter(F.col("inner") >= F.get(least, "rule_no")).groupBy("blob", "rule_no")
             .agg(F.sort_array(F.collect_list(F.struct((F.col("end") - F.col("size")).alias("start"), "rule_no",
                                                       F.get(kinds, "rule_no").alias("kind"), "end"))).alias("found")))
    done = scanned.select("blob", F.explode("todo").alias("rule"))
    named = F.get(F.array(*map(F.lit, names)), "rule_no")
    (done.join(found.select("blob", named.alias("rule"), "found"), ["blob", "rule"], "left")
     .write.mode("append").option("compression", "zstd").parquet(ledger_path))

    known = (spark.read.parquet(ledger_path).filter(F.col("rule").isin(names) & F.col("found").isNotNull())
             .dropDuplicates(["blob", "rule"]).groupBy("blob")
             .agg(F.sort_array(F.flatten(F.collect_list("found"))).alias("found")))
    return (addressed.join(known, "blob", "left")
            .select("path", "blob", F.coalesce("found", F.array().cast(known.schema["found"].dataType)).alias("found")))


def _joined(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Find the secrets in every document, against a ledger that starts empty.

    One row per document: the number of spans of each basic kind, the SHA-256 of the
    list of those spans, and the list of all spans (``kind:start:end``, comma-joined).
    """
    docs = read_documents(spark, root)
    found = scan_versions(docs.select(F.col("doc_id").alias("path"), "text"), new_run_dir(spark, "secret-ledger"))
    basic = ("assign", "access", "hex")
    return found.select(F.col("path").alias("doc_id"), *[_count(F.col("found"), k).alias(f"n_{k}") for k in basic],
                        F.sha2(_joined(F.filter("found", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
                        _joined(F.col("found")).alias("spans"))


def mask_secrets(docs: DataFrame, ledger_path: str | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mask, and ``n_chars`` brought up to date.

    Texts without a secret stay as they are. Rows keep their other columns; a NULL
    text stays NULL. Rows without a doc_id are scanned and masked like others.
    """
    rows = docs.select(F.col("doc_id").alias("path"), "text")
    found = scan_versions(rows, ledger_path or new_run_dir(docs.sparkSession, "secret-ledger"))
    spans = found.filter(F.size("found") > 0).select("blob", "found").dropDuplicates(["blob"])
    # The row travels as one struct, so none of its columns can clash with those used here.
    joined = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.sha2(docs["text"], 256).alias("blob")).join(
        spans, "blob", "left")
    text = F.col("row")["text"]
    # Walk through the spans by start; ``at`` is the first character not yet copied.
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("out"))
    walked = F.aggregate("found", start, lambda acc, s: F.struct(
        F.greatest(acc["at"], s["end"] + 1).alias("at"),
        F.when(s["start"] + 1 >= acc["at"], F.concat(acc["out"], F.array(
            F.substring(text, acc["at"], s["start"] + 1 - acc["at"]), F.lit(MASK)))).otherwise(acc["out"]).alias("out")),
        lambda acc: F.concat(F.array_join(acc["out"], ""), F.substring(text, acc["at"], F.length(text))))
    joined = joined.withColumn("masked", F.when(F.col("found").isNotNull(), walked))
    new = {"text": F.col("masked"), "n_chars": F.length("masked")}
    return joined.select(*[
        (F.when(F.col("masked").isNull(), F.col("row")[c]).otherwise(new[c].cast(docs.schema[c].dataType)) if c in new
         else F.col("row")[c]).alias(c) for c in docs.columns])
