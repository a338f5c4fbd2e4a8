"""Declarative data-quality rules: count failing rows, grade them and log the run.

A rule names a table, a column and a kind:

* ``not_null``    fails on NULL;
* ``below``       fails when the value is under ``bound`` (at it too when ``bound_inclusive``);
* ``after_as_of`` fails when the value is later than the run's load time;
* ``allowed``     fails when the value is non-NULL and not in ``allowed_values``;
* ``unique``      each surplus row fails: rows minus distinct non-NULL values;
* ``exists_in``   fails when the value is non-NULL and absent from ``parent_table.parent_column``.

All row-wise rules of one table are evaluated in a single aggregation (one scan
per table, not one query per rule). Referential rules aggregate the child by key
first, so a key shared by millions of orphan rows becomes one row before the
anti join. Results are unpivoted to one row per rule and graded with column
expressions; nothing but the small rule table is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import sqltext as q
from tillroll.functions.columns import as_of_lit, round_ratio

ROW_WISE_KINDS = ("not_null", "below", "after_as_of", "allowed")


@dataclass(frozen=True)
class Rule:
    rule_id: int
    table_name: str
    column_name: str
    rule_kind: str
    check_name: str | None = None
    check_type: str | None = None
    bound: Decimal | None = None
    bound_inclusive: bool | None = None
    allowed_values: tuple[str, ...] | None = None
    parent_table: str | None = None
    parent_column: str | None = None

    @classmethod
    def from_row(cls, row) -> Rule:
        d = row.asDict()
        vals = d.get("allowed_values")
        return cls(
            rule_id=int(d["rule_id"]), table_name=d["table_name"], column_name=d["column_name"],
            rule_kind=d["rule_kind"], check_name=d.get("check_name"), check_type=d.get("check_type"),
            bound=d.get("bound"), bound_inclusive=d.get("bound_inclusive"),
            allowed_values=tuple(vals) if vals is not None else None,
            parent_table=d.get("parent_table"), parent_column=d.get("parent_column"),
        )


def load_rules(rules: DataFrame) -> list[Rule]:
    """The rule table is configuration (a handful of rows that does not grow with the data)."""
    return [Rule.from_row(r) for r in rules.collect()]


def check_not_null(column: str) -> Column:
    """Completeness: number of rows whose ``column`` is NULL."""
    return F.count_if(F.col(column).isNull())


def check_range(column: str, lower, inclusive: bool = False) -> Column:
    """Validity: number of rows under ``lower`` (at it too when ``inclusive``); NULL never fails."""
    c, bound = F.col(column), F.lit(lower)
    return F.count_if((c <= bound) if inclusive else (c < bound))


def check_not_future(column: str, as_of: dt.datetime | str) -> Column:
    """Validity: number of rows later than the load time; NULL never fails."""
    return F.count_if(F.col(column) > as_of_lit(as_of))


def check_allowed(column: str, values) -> Column:
    """Validity: number of non-NULL values outside ``values`` (exact comparison)."""
    c = F.col(column)
    return F.count_if(c.isNotNull() & ~c.isin(*values))


def check_unique(column: str) -> Column:
    """Uniqueness: surplus rows, all rows minus the distinct non-NULL values."""
    return F.count(F.lit(1)) - F.count_distinct(F.col(column))


def check_references(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Referential integrity: one row, ``failed``: child rows whose non-NULL value no parent row carries."""
    return _orphans(child, column, parent, parent_column).withColumnRenamed("__orphans", "failed")


def failing(rule: Rule, as_of: dt.datetime | str | None = None) -> Column:
    """Predicate that is true exactly on the rows a row-wise rule counts as failed."""
    c = F.col(rule.column_name)
    if rule.rule_kind == "not_null":
        return c.isNull()
    if rule.rule_kind == "below":
        bound = F.lit(rule.bound)
        return (c <= bound) if rule.bound_inclusive else (c < bound)
    if rule.rule_kind == "after_as_of":
        if as_of is None:
            raise ValueError("after_as_of rules need as_of")
        return c > as_of_lit(as_of)
    if rule.rule_kind == "allowed":
        return c.isNotNull() & ~c.isin(*(rule.allowed_values or ()))
    raise ValueError(f"rule {rule.rule_id}: {rule.rule_kind} is not a row-wise rule")


def rule_failures(rule: Rule, as_of: dt.datetime | str | None = None) -> Column:
    """The aggregate that counts a row-wise or uniqueness rule's failures over one table."""
    kind = rule.rule_kind
    if kind == "not_null":
        return check_not_null(rule.column_name)
    if kind == "below":
        return check_range(rule.column_name, rule.bound, bool(rule.bound_inclusive))
    if kind == "after_as_of":
        if as_of is None:
            raise ValueError("after_as_of rules need as_of")
        return check_not_future(rule.column_name, as_of)
    if kind == "allowed":
        return check_allowed(rule.column_name, rule.allowed_values or ())
    if kind == "unique":
        return check_unique(rule.column_name)
    raise ValueError(f"rule {rule.rule_id}: {kind} is not evaluated by one aggregation")


def _table_counts(df: DataFrame, table: str, rules: Sequence[Rule], as_of) -> DataFrame:
    """One aggregation over ``df``: total rows plus one failure count per rule, unpivoted to rows."""
    aggs = [F.count(F.lit(1)).alias("__total")]
    for r in rules:
        if r.rule_kind != "exists_in":
            aggs.append(rule_failures(r, as_of).alias(f"__f{r.rule_id}"))
    counts = df.agg(*aggs)
    rows = []
    for r in rules:
        failed = F.col(f"__f{r.rule_id}") if r.rule_kind != "exists_in" else F.lit(0).cast("bigint")
        rows.append(F.struct(
            F.lit(r.rule_id).alias("rule_id"), F.lit(table).alias("table_name"),
            F.lit(r.column_name).alias("column_name"), F.col("__total").alias("total_records"),
            failed.cast("bigint").alias("failed_records"),
        ))
    return counts.select(F.inline(F.array(*rows)))


def _orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Number of child rows whose non-NULL ``column`` matches no ``parent_column`` value."""
    per_key = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__k")).agg(
        F.count(F.lit(1)).alias("__n")
    )
    keys = parent.select(F.col(parent_column).alias("__p")).where(F.col("__p").isNotNull()).distinct()
    missing = per_key.join(keys, F.col("__k") == F.col("__p"), "left_anti")
    return missing.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("__orphans"))


def check_counts(tables: Mapping[str, DataFrame], rules: Sequence[Rule],
                 as_of: dt.datetime | str | None = None) -> DataFrame:
    """``(rule_id, table_name, column_name, total_records, failed_records)`` for every rule.

    ``total_records`` counts all rows of the rule's table, repeats included.
    """
    parts = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        by_table.setdefault(r.table_name, []).append(r)
    for table, trs in by_table.items():
        counts = _table_counts(tables[table], table, trs, as_of)
        for r in trs:
            if r.rule_kind == "exists_in":
                orphans = _orphans(tables[table], r.column_name, tables[r.parent_table], r.parent_column)
                orphans = orphans.select(F.lit(r.rule_id).alias("rule_id"), "__orphans")
                counts = (
                    counts.join(orphans, "rule_id", "left")
                    .withColumn("failed_records", F.coalesce(F.col("__orphans"), F.col("failed_records")))
                    .drop("__orphans")
                )
            elif r.rule_kind not in ROW_WISE_KINDS + ("unique",):
                raise ValueError(f"rule {r.rule_id}: unknown kind {r.rule_kind}")
        parts.append(counts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def grade(counts: DataFrame) -> DataFrame:
    """Add ``pass_rate`` and ``status`` to rows of ``total_records`` and ``failed_records``.

    An empty table counts as one row. ``pass_rate`` is the passing share in
    percent, rounded half away from zero to 4 places. PASS when nothing fails,
    WARN when under 10% fails, otherwise FAIL.
    """
    total = F.when(F.col("total_records") == 0, F.lit(1).cast("bigint")).otherwise(F.col("total_records"))
    failed = F.col("failed_records")
    return (
        counts.withColumn("total_records", total)
        .withColumn("pass_rate", round_ratio((F.col("total_records") - failed) * 100, "total_records", 4, precision=8))
        .withColumn(
            "status",
            F.when(failed == 0, F.lit("PASS"))
            .when(failed * 10 < F.col("total_records"), F.lit("WARN"))
            .otherwise(F.lit("FAIL")),
        )
    )


def quality_audit(tables: Mapping[str, DataFrame], rules: DataFrame, run_id: str,
                  as_of: dt.datetime | str) -> DataFrame:
    """One graded log row per rule, ``log_id`` = ``rule_id``, all tagged with ``run_id``.

    A FAIL stops nothing; the caller decides what follows.
    """
    parsed = load_rules(rules)
    graded = grade(check_counts(tables, parsed, as_of))
    names = rules.select("rule_id", "check_name", "check_type")
    return graded.join(names, "rule_id").select(
        F.col("rule_id").cast("bigint").alias("log_id"),
        F.lit(run_id).alias("run_id"),
        "table_name", "check_name", "check_type",
        F.col("total_records").cast("bigint"),
        F.col("failed_records").cast("bigint"),
        "pass_rate", "status",
        as_of_lit(as_of).alias("logged_at"),
    )


def quality_summary(log: DataFrame, by: Sequence[str], run_id: str | None = None) -> DataFrame:
    """Checks per ``by`` group (for one run when ``run_id`` is given), sorted by the group columns."""
    if run_id is not None:
        log = log.filter(F.col("run_id") == F.lit(run_id))
    return log.groupBy(*by).agg(F.count(F.lit(1)).alias("check_count")).orderBy(*by)


def status_summary(log: DataFrame, run_id: str | None = None) -> DataFrame:
    """Checks per status for one run (or all rows when ``run_id`` is None)."""
    return quality_summary(log, ["status"], run_id)


def type_status_summary(log: DataFrame) -> DataFrame:
    """Checks per (check_type, status), sorted by both."""
    return quality_summary(log, ["check_type", "status"])


# Fixed checks that report their counts without grading.
NULL_CHECKS = (
    Rule(1, "shop_orders", "customer_id", "not_null"),
    Rule(2, "order_lines", "order_id", "not_null"),
    Rule(3, "purchase_orders", "supplier_id", "not_null"),
)
RANGE_CHECKS = (
    Rule(1, "shop_orders", "total_amount", "below", bound=Decimal(0), bound_inclusive=False),
    Rule(2, "order_lines", "quantity", "below", bound=Decimal(0), bound_inclusive=True),
    Rule(3, "order_lines", "net_amount", "below", bound=Decimal(0), bound_inclusive=False),
    Rule(4, "purchase_orders", "total_cost", "below", bound=Decimal(0), bound_inclusive=False),
)
FUTURE_DATE_CHECKS = (Rule(1, "shop_orders", "order_date", "after_as_of"),)
ALLOWED_VALUE_CHECKS = (
    Rule(1, "shop_orders", "order_status", "allowed",
         allowed_values=("PENDING", "PROCESSING", "SHIPPED", "DELIVERED")),
    Rule(2, "purchase_orders", "purchase_status", "allowed",
         allowed_values=("ORDERED", "IN_TRANSIT", "DELIVERED", "CANCELLED")),
)
DUPLICATE_KEY_CHECKS = (
    Rule(1, "shop_orders", "order_id", "unique"),
    Rule(2, "order_lines", "sale_id", "unique"),
    Rule(3, "purchase_orders", "purchase_id", "unique"),
)
ORPHAN_CHECKS = (
    Rule(1, "order_lines", "order_id", "exists_in", parent_table="shop_orders", parent_column="order_id"),
)


def run_checks(tables: Mapping[str, DataFrame], rules: Sequence[Rule],
               as_of: dt.datetime | str | None = None) -> DataFrame:
    """``(table_name, column_name, failed_records, total_records)`` per rule, in rule order."""
    return (
        check_counts(tables, rules, as_of)
        .select("table_name", "column_name", "failed_records", "total_records")
    )


# Expected rows stated in DuckDB SQL for the fixed checks.
def _check_sql(table: str, column: str, failed: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
            f"CAST(count(*) FILTER (WHERE {failed}) AS BIGINT) AS failed_records, "
            f"CAST(count(*) AS BIGINT) AS total_records FROM {table}")


NULL_CHECKS_SQL = "\nUNION ALL\n".join([
    _check_sql("shop_orders", "customer_id", "customer_id IS NULL"),
    _check_sql("order_lines", "order_id", "order_id IS NULL"),
    _check_sql("purchase_orders", "supplier_id", "supplier_id IS NULL"),
])
RANGE_CHECKS_SQL = "\nUNION ALL\n".join([
    _check_sql("shop_orders", "total_amount", "total_amount < 0"),
    _check_sql("order_lines", "quantity", "quantity <= 0"),
    _check_sql("order_lines", "net_amount", "net_amount < 0"),
    _check_sql("purchase_orders", "total_cost", "total_cost < 0"),
])
FUTURE_DATE_CHECK_SQL = """
SELECT CAST(count(*) FILTER (WHERE order_date > TIMESTAMP '{as_of}') AS BIGINT) AS failed_records,
       CAST(count(*) AS BIGINT) AS total_records FROM shop_orders
"""
ALLOWED_VALUE_CHECKS_SQL = "\nUNION ALL\n".join([
    _check_sql("shop_orders", "order_status",
               "order_status NOT IN ('PENDING', 'PROCESSING', 'SHIPPED', 'DELIVERED')"),
    _check_sql("purchase_orders", "purchase_status",
               "purchase_status NOT IN ('ORDERED', 'IN_TRANSIT', 'DELIVERED', 'CANCELLED')"),
])
DUPLICATE_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) - count(DISTINCT {c}) AS BIGINT) "
    f"AS failed_records, CAST(count(*) AS BIGINT) AS total_records FROM {t}"
    for t, c in [("shop_orders", "order_id"), ("order_lines", "sale_id"), ("purchase_orders", "purchase_id")]
)
ORPHAN_REFERENCE_CHECK_SQL = """
SELECT CAST(count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN
                             (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS BIGINT)
         AS failed_records,
       CAST(count(*) AS BIGINT) AS total_records FROM order_lines
"""
TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in ["shop_orders", "order_lines", "purchase_orders", "dq_rules"]
)

# Failure counts of the twelve declared rules, by (table, column, kind), joined to the rule table.
_RULE_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS t, '{c}' AS c, '{k}' AS k, count(*) FILTER (WHERE {cond}) AS f, count(*) AS n FROM {t}"
    for t, c, k, cond in [
        ("shop_orders", "customer_id", "not_null", "customer_id IS NULL"),
        ("shop_orders", "total_amount", "below", "total_amount < 0"),
        ("shop_orders", "order_date", "after_as_of", "order_date > TIMESTAMP '{as_of}'"),
        ("shop_orders", "order_status", "allowed",
         "order_status NOT IN ('PENDING', 'PROCESSING', 'SHIPPED', 'DELIVERED')"),
        ("order_lines", "order_id", "not_null", "order_id IS NULL"),
        ("order_lines", "order_id", "exists_in", "order_id NOT IN (SELECT order_id FROM shop_orders)"),
        ("order_lines", "quantity", "below", "quantity <= 0"),
        ("order_lines", "net_amount", "below", "net_amount < 0"),
        ("purchase_orders", "supplier_id", "not_null", "supplier_id IS NULL"),
        ("purchase_orders", "purchase_status", "allowed",
         "purchase_status NOT IN ('ORDERED', 'IN_TRANSIT', 'DELIVERED', 'CANCELLED')"),
        ("purchase_orders", "total_cost", "below", "total_cost < 0"),
    ]
) + "\nUNION ALL\nSELECT 'shop_orders', 'order_id', 'unique', count(*) - count(DISTINCT order_id), count(*) FROM shop_orders"

QUALITY_AUDIT_SQL = f"""
WITH c AS ({_RULE_FAILURES_SQL}),
g AS (SELECT r.rule_id, r.table_name, r.check_name, r.check_type, CASE WHEN c.n = 0 THEN 1 ELSE c.n END AS total,
             c.f AS failed
      FROM dq_rules r JOIN c ON c.t = r.table_name AND c.c = r.column_name AND c.k = r.rule_kind)
SELECT CAST(rule_id AS BIGINT) AS log_id, '{{run_id}}' AS run_id, table_name, check_name, check_type,
       CAST(total AS BIGINT) AS total_records, CAST(failed AS BIGINT) AS failed_records,
       {q.round_ratio('(total - failed) * 100', 'total', 4, precision=8)} AS pass_rate,
       CASE WHEN failed = 0 THEN 'PASS' WHEN failed * 10 < total THEN 'WARN' ELSE 'FAIL' END AS status,
       TIMESTAMP '{{as_of}}' AS logged_at
FROM g
"""

QUALITY_STATUS_SUMMARY_SQL = f"""
SELECT status, CAST(count(*) AS BIGINT) AS check_count FROM ({QUALITY_AUDIT_SQL}) GROUP BY status
"""

QUALITY_TYPE_STATUS_SUMMARY_SQL = f"""
SELECT check_type, status, CAST(count(*) AS BIGINT) AS check_count FROM ({QUALITY_AUDIT_SQL})
GROUP BY check_type, status ORDER BY check_type, status
"""

ORDER_QUALITY_STREAM_SQL = f"""
SELECT CAST(rule_id AS INTEGER) AS rule_id, check_name, CAST(total AS BIGINT) AS total_records,
       CAST(failed AS BIGINT) AS failed_records
FROM (SELECT r.rule_id, r.check_name, c.n AS total, c.f AS failed
      FROM dq_rules r JOIN ({_RULE_FAILURES_SQL}) c ON c.t = r.table_name AND c.c = r.column_name
           AND c.k = r.rule_kind
      WHERE r.table_name = 'shop_orders')
"""
RAW_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in ["shop_orders", "order_lines", "purchase_orders"]
)
