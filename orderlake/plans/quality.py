"""Declarative data-quality rules evaluated on staged batches, and the publish gate.

A rule pack is a small table of rule records (name, target table, column,
check type, severity, parameters). The rules are compiled into column
expressions and evaluated in **one aggregation pass per target table**,
grouped by batch, instead of one query per rule. Referential rules need a
join, so each runs as its own anti-join aggregate. A rule that cannot be
evaluated (unknown check type, bad column, expression or value) yields
``rows_checked = 0, rows_failed = 1`` without stopping the others.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import folded
from orderlake.plans.staging import feed_field
from orderlake.session import materialize

CHECK_TYPES = {"not_null", "unique", "range", "accepted_values", "row_count", "referential", "custom", "regex"}


@dataclass(frozen=True)
class Rule:
    rule_name: str
    table_name: str
    column_name: str | None
    check_type: str
    severity: str | None
    min_value: float | None = None
    max_value: float | None = None
    accepted_values: tuple | None = None
    expression: str | None = None
    ref_table: str | None = None
    ref_column: str | None = None
    min_rows: int | None = None
    pattern: str | None = None


def load_rules(rules_df: DataFrame) -> list[Rule]:
    """Collect the rule pack (configuration, a few rows) to build expressions."""
    out = []
    for r in rules_df.collect():
        d = r.asDict()
        av = d.get("accepted_values")
        out.append(Rule(
            rule_name=d["rule_name"], table_name=d["table_name"], column_name=d.get("column_name"),
            check_type=d["check_type"], severity=d.get("severity"), min_value=d.get("min_value"),
            max_value=d.get("max_value"), accepted_values=tuple(av) if av is not None else None,
            expression=d.get("expression"), ref_table=d.get("ref_table"), ref_column=d.get("ref_column"),
            min_rows=d.get("min_rows"), pattern=d.get("pattern")))
    return out


def _violated(rule: Rule) -> Column:
    """Whether a single row breaks the rule (NULL counts as no); for checks that look at one row at a time."""
    c = F.col(rule.column_name) if rule.column_name else None
    t = rule.check_type
    if t == "not_null":
        return c.isNull()
    if t == "range":
        outside = F.lit(False)
        if rule.min_value is not None:
            outside = outside | (c < F.lit(rule.min_value))
        if rule.max_value is not None:
            outside = outside | (c > F.lit(rule.max_value))
        return c.isNotNull() & outside
    if t == "accepted_values":
        values = [folded(F.lit(str(v))) for v in (rule.accepted_values or ())]
        member = folded(c.cast("string")).isin(values) if values else F.lit(False)
        return c.isNotNull() & ~member
    if t == "custom":
        return ~F.expr(rule.expression)
    if t == "regex":
        return c.isNotNull() & ~c.cast("string").rlike(rule.pattern)
    raise ValueError(f"unknown check type {t!r}")


def _failed_expr(rule: Rule) -> Column:
    """Per-batch aggregate counting the rule's failing rows (non-referential checks)."""
    if rule.check_type == "unique":
        return F.count(F.lit(1)) - F.count_distinct(F.col(rule.column_name))
    if rule.check_type == "row_count":
        return (F.count(F.lit(1)) < F.lit(int(rule.min_rows or 0))).cast("long")
    return F.count_if(_violated(rule))


def _with_reference(target: DataFrame, rule: Rule, ref: DataFrame) -> DataFrame:
    """The target's rows with ``_found``, which is NULL where the same batch of ``ref`` lacks the value."""
    keys = ref.select("load_batch_id", F.col(rule.ref_column).alias("_ref")).distinct().withColumn("_found", F.lit(True))
    return target.join(keys, (target["load_batch_id"] == keys["load_batch_id"]) & (
        F.col(rule.column_name) == F.col("_ref")), "left").drop(keys["load_batch_id"])


def _compiles(target: DataFrame, expr: Column) -> str | None:
    """None when ``expr`` analyses against ``target``, else the error text."""
    try:
        target.groupBy("load_batch_id").agg(expr.alias("_probe")).schema
        return None
    except Exception as exc:
        return str(exc)


def _counted(target: DataFrame, compiled: list[tuple[Rule, Column]]) -> tuple[list[DataFrame], dict[str, str]]:
    """Failing rows per batch and rule in one pass, and the errors of rules that cannot be evaluated.

    If the pass fails, each half of the rules is tried on its own, so a bad rule
    costs a few more passes and takes no other rule with it.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")] + [e.cast("long").alias(f"_r{i}") for i, (_, e) in enumerate(compiled)]
    stacked = F.inline(F.array(*[
        F.struct(F.lit(r.rule_name).alias("rule_name"), F.col("_rows").alias("rows_checked"),
                 F.col(f"_r{i}").alias("rows_failed")) for i, (r, _) in enumerate(compiled)]))
    try:
        return [materialize(target.groupBy("load_batch_id").agg(*aggs).select("load_batch_id", stacked), "rules")], {}
    except (PySparkException, Py4JError) as exc:
        if len(compiled) == 1:
            return [], {compiled[0][0].rule_name: str(exc)}
    half = len(compiled) // 2
    (first, errors), (second, more) = _counted(target, compiled[:half]), _counted(target, compiled[half:])
    return first + second, errors | more


def evaluate_rules(rules: list[Rule], targets: dict[str, DataFrame], batch_ids: DataFrame) -> DataFrame:
    """One result row per batch and rule: rows checked, rows failed, pass rate, verdict."""
    pieces: list[DataFrame] = []
    errors: dict[str, str] = {}
    by_table: dict[str, list[tuple[Rule, Column]]] = {}
    for rule in rules:
        target = targets.get(rule.table_name)
        if target is None:
            errors[rule.rule_name] = f"unknown table {rule.table_name!r}"
            continue
        if rule.check_type == "referential":
            ref = targets.get(rule.ref_table)
            if ref is None or rule.column_name not in target.columns or rule.ref_column not in ref.columns:
                errors[rule.rule_name] = "referential rule names an unknown table or column"
                continue
            joined = _with_reference(target, rule, ref)
            try:
                pieces.append(materialize(joined.groupBy("load_batch_id").agg(
                    F.count(F.lit(1)).alias("rows_checked"),
                    F.count_if(F.col("_found").isNull()).alias("rows_failed")).withColumn(
                    "rule_name", F.lit(rule.rule_name)), "rules"))
            except (PySparkException, Py4JError) as exc:
                # For example text that does not convert to the type of the column it refers to.
                errors[rule.rule_name] = str(exc)
            continue
        if rule.check_type not in CHECK_TYPES:
            errors[rule.rule_name] = f"unknown check type {rule.check_type!r}"
            continue
        try:
            expr = _failed_expr(rule)
        except Exception as exc:
            errors[rule.rule_name] = str(exc)
            continue
        problem = _compiles(target, expr)
        if problem:
            errors[rule.rule_name] = problem
            continue
        by_table.setdefault(rule.table_name, []).append((rule, expr))

    for table, compiled in by_table.items():
        counted, failed = _counted(targets[table], compiled)
        pieces += counted
        errors |= failed

    spark = batch_ids.sparkSession
    if not rules:
        return spark.createDataFrame([], RESULT_SCHEMA)
    # Every batch gets every rule: the rule metadata is generated per batch row
    # from literals (a few rows of configuration), not joined.
    meta = F.inline(F.array(*[F.struct(
        F.lit(r.rule_name).alias("rule_name"), F.lit(r.table_name).alias("table_name"),
        F.lit(r.column_name).cast("string").alias("column_name"), F.lit(r.check_type).alias("check_type"),
        F.lit(r.severity).cast("string").alias("severity"),
        F.lit(errors.get(r.rule_name)).cast("string").alias("error"),
        F.lit(r.check_type == "row_count").alias("is_row_count"),
        F.lit(int(r.min_rows or 0)).cast("long").alias("min_rows")) for r in rules]))
    grid = batch_ids.select("load_batch_id").distinct().select("load_batch_id", meta)
    counts = None
    for p in pieces:
        p = p.select("load_batch_id", "rule_name", F.col("rows_checked").cast("long"),
                     F.col("rows_failed").cast("long"))
        counts = p if counts is None else counts.unionByName(p)
    if counts is not None:
        grid = grid.join(counts, ["load_batch_id", "rule_name"], "left")
    else:
        grid = grid.withColumns({"rows_checked": F.lit(None).cast("long"), "rows_failed": F.lit(None).cast("long")})
    errored = F.col("error").isNotNull()
    # A batch with no rows in the target table: nothing checked; a row-count rule fails.
    checked = F.when(errored, F.lit(0)).otherwise(F.coalesce("rows_checked", F.lit(0))).cast("long")
    failed = (F.when(errored, F.lit(1))
              .when(F.col("rows_failed").isNull(),
                    F.when(F.col("is_row_count") & (F.col("min_rows") > 0), 1).otherwise(0))
              .otherwise(F.col("rows_failed"))).cast("long")
    out = grid.withColumns({"rows_checked": checked, "rows_failed": failed})
    pass_rate = F.when(F.col("rows_checked") == 0, F.lit(0.0)).otherwise(
        F.lit(1.0) - F.col("rows_failed").cast("double") / F.col("rows_checked").cast("double"))
    detail = (F.when(errored, F.concat(F.lit(UNEVALUATED), F.col("error")))
              .when(F.col("rows_failed") > 0, F.format_string("%d of %d rows failed %s",
                                                               F.col("rows_failed"), F.col("rows_checked"),
                                                               F.col("check_type"))))
    return out.select(
        F.col("load_batch_id").alias("batch_id"), "rule_name", "table_name", "column_name", "check_type",
        "severity", "rows_checked", "rows_failed", pass_rate.alias("pass_rate"),
        (F.col("rows_failed") == 0).alias("passed"), detail.alias("failure_detail"))


RESULT_SCHEMA = ("batch_id string, rule_name string, table_name string, column_name string, check_type string, "
                 "severity string, rows_checked long, rows_failed long, pass_rate double, passed boolean, "
                 "failure_detail string")


#: Text that opens the detail of a rule that could not be evaluated.
UNEVALUATED = "rule could not be evaluated: "


def violations(rules: list[Rule], results: DataFrame, targets: dict[str, DataFrame], origins: dict[str, DataFrame]) -> DataFrame:
    """The staged rows that fail each rule, with the landed line each one was taken from.

    ``results`` is what ``evaluate_rules`` found for the same rules and targets. ``origins``
    are the targets with ``_raw_id``, ``_source_file`` and the line's text fields in ``_raw``
    (see ``staging.with_origin``). Of rows that share a value which should be unique, the one
    landed first is no violation. Rules on row counts and rules that could not be
    evaluated have no rows. ``raw_value`` is the text behind the rule's column as it was sent,
    NULL for computed columns.
    """
    failed = results.where((F.col("rows_failed") > 0) & (F.col("check_type") != "row_count") & ~F.startswith(
        F.col("failure_detail"), F.lit(UNEVALUATED))).select("rule_name").distinct()
    names = {r["rule_name"] for r in failed.collect()}
    found, by_table = [], {}
    for rule in (r for r in rules if r.rule_name in names):
        rows = origins[rule.table_name]
        if rule.check_type == "referential":
            found.append(_with_reference(rows, rule, targets[rule.ref_table]).where("_found IS NULL").select(
                "load_batch_id", "_source_file", "_raw_id", _broken(rule).alias("_rule")))
        elif rule.check_type == "unique":
            found.append(_repeated(rows, rule.column_name).select(
                "load_batch_id", "_source_file", "_raw_id", _broken(rule).alias("_rule")))
        else:
            by_table.setdefault(rule.table_name, []).append(F.when(_violated(rule), _broken(rule)))
    for table, broken in by_table.items():
        found.append(origins[table].select("load_batch_id", "_source_file", "_raw_id", F.explode(F.array_compact(F.array(*broken))).alias("_rule")))
    if not found:
        return results.sparkSession.createDataFrame([], VIOLATION_SCHEMA)
    return reduce(DataFrame.unionByName, found).select(
        F.col("load_batch_id").alias("batch_id"), "_rule.rule_name", "_rule.severity", F.col("_source_file").alias("source_file"),
        F.col("_raw_id").alias("raw_id"), "_rule.raw_value")


VIOLATION_SCHEMA = "batch_id string, rule_name string, severity string, source_file string, raw_id long, raw_value string"


def _broken(rule: Rule) -> Column:
    field = feed_field(rule.column_name)
    value = F.col(f"_raw.{field}") if field else F.lit(None)
    return F.struct(F.lit(rule.rule_name).alias("rule_name"), F.lit(rule.severity).cast("string").alias("severity"),
                    value.cast("string").alias("raw_value"))


def _repeated(rows: DataFrame, column: str) -> DataFrame:
    """Rows without a value, and all but the first landed of those sharing one in their batch."""
    first = rows.where(F.col(column).isNotNull()).groupBy(F.col("load_batch_id").alias("_batch"), F.col(column).alias("_value")).agg(
        F.min("_raw_id").alias("_first"))
    joined = rows.join(first, (F.col("load_batch_id") == F.col("_batch")) & (F.col(column) == F.col("_value")), "left")
    return joined.where(F.col("_first").isNull() | (F.col("_raw_id") != F.col("_first")))


def _zero_if_null(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)


def quality_summary(results: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """Per batch: rules passed and failed, failures by severity, critical flag, share passed."""
    failed = ~F.col("passed")
    agg = results.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rules"),
        F.count_if(F.col("passed")).alias("rules_passed"),
        F.count_if(failed).alias("rules_failed"),
        F.count_if(failed & (F.col("severity") == "critical")).alias("critical_failures"),
        F.count_if(failed & (F.col("severity").isNull() | (F.col("severity") == "warning"))).alias(
            "warning_failures"))
    base = batch_ids.select(F.col("load_batch_id").alias("batch_id")).distinct()
    out = base.join(agg, "batch_id", "left")
    return out.select(
        "batch_id", _zero_if_null("rules"), _zero_if_null("rules_passed"), _zero_if_null("rules_failed"),
        _zero_if_null("critical_failures"), _zero_if_null("warning_failures"), (F.coalesce(F.col("critical_failures"), F.lit(0)) > 0).alias("has_critical_failures"),
        F.when(F.coalesce(F.col("rules"), F.lit(0)) == 0, F.lit(1.0)).otherwise(
            F.col("rules_passed").cast("double") / F.col("rules").cast("double")).alias("overall_pass_rate"))


def publishable_batches(summary: DataFrame) -> DataFrame:
    """Gate: a batch publishes exactly when no critical rule failed."""
    return summary.select("batch_id", (~F.col("has_critical_failures")).alias("publish"),
                          F.col("critical_failures").alias("blocking_rules"))
