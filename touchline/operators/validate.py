"""Filters, validation rules and warehouse constraint checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import is_missing, strip_ws


def ok_pages(pages: DataFrame) -> DataFrame:
    """Fetches with HTTP status exactly 200 (all rows when there is no status column)."""
    if "status" not in pages.columns:
        return pages
    return pages.filter(F.col("status") == 200)


def require_structure(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop documents where any of ``keys`` is NULL."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return docs.filter(cond)


def first_failed_rule(required: Sequence[str], non_blank: Sequence[str] = ()) -> tuple[object, list[str]]:
    """A column naming the first broken rule, NULL when the row passes.

    Rules in order: each ``required`` field present and non-empty
    (``missing:<field>``), then each ``non_blank`` field non-empty after
    stripping Unicode whitespace (``blank:<field>``).
    """
    expr = None
    names = []
    for f in required:
        rule = f"missing:{f}"
        names.append(rule)
        expr = (F.when(is_missing(F.col(f)), F.lit(rule)) if expr is None
                else expr.when(is_missing(F.col(f)), F.lit(rule)))
    for f in non_blank:
        rule = f"blank:{f}"
        names.append(rule)
        cond = strip_ws(F.col(f)) == ""
        expr = F.when(cond, F.lit(rule)) if expr is None else expr.when(cond, F.lit(rule))
    return expr, names


def require_fields(df: DataFrame, required: Sequence[str], non_blank: Sequence[str] = (),
                   reason: str = "reject_reason") -> DataFrame:
    """Tag every row with the first rule it breaks (NULL for valid rows)."""
    expr, _ = first_failed_rule(required, non_blank)
    return df.withColumn(reason, expr)


def drop_empty_groups(docs: DataFrame, child: str) -> DataFrame:
    """Drop documents whose child list is NULL or empty."""
    return docs.filter(F.size(F.col(child)) > 0)


def conform(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select and cast to a target layout: ``{target_name: "source_expr type"}``.

    Each value is ``"<source column> <type>"``; the result has exactly the
    mapping's columns in its order.
    """
    out = []
    for target, spec in columns.items():
        source, dtype = spec.rsplit(" ", 1)
        out.append(F.col(source).cast(dtype).alias(target))
    return df.select(*out)


def check_constraints(table: str, df: DataFrame, id_col: str, not_null: Sequence[str],
                      max_length: Mapping[str, int],
                      parents: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Rows breaking the warehouse rules: ``(table_name, row_id, rule, column_name)``.

    Row rules (NOT NULL, text length) are evaluated in one pass into an array
    of findings; the primary-key rule is a grouped count on the id and the
    foreign-key rule an anti-join against the parent's ids.
    """
    findings = []
    for c in not_null:
        findings.append(F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"),
                                                           F.lit(c).alias("column_name"))))
    for c, limit in max_length.items():
        findings.append(F.when(F.length(F.col(c)) > limit, F.struct(F.lit("max_length").alias("rule"),
                                                                    F.lit(c).alias("column_name"))))
    row_rules = (df.select(F.col(id_col).cast("bigint").alias("row_id"),
                           F.explode(F.filter(F.array(*findings), lambda x: x.isNotNull())).alias("f"))
                 .select(F.lit(table).alias("table_name"), "row_id", "f.rule", "f.column_name"))
    dup_ids = (df.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
               .select(F.lit(table).alias("table_name"), F.col(id_col).cast("bigint").alias("row_id"),
                       F.lit("primary_key").alias("rule"), F.lit(id_col).alias("column_name")))
    out = row_rules.unionByName(dup_ids)
    for fk, parent in (parents or {}).items():
        orphans = (df.filter(F.col(fk).isNotNull())
                   .join(parent.select(F.col(fk)).distinct(), fk, "left_anti")
                   .select(F.lit(table).alias("table_name"), F.col(id_col).cast("bigint").alias("row_id"),
                           F.lit("foreign_key").alias("rule"), F.lit(fk).alias("column_name")))
        out = out.unionByName(orphans)
    return out.distinct()
