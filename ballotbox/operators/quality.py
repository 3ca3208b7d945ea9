"""Constraint checks of the election schema, as Spark jobs that return violations.

Parquet enforces no constraint, so each rule of the schema (NOT NULL, the
gender domain, text lengths, primary and foreign keys) is a check that reports
offending rows, and ``validate_rows`` applies all of them in load order.
Each check scans a table once: per-row rule results are exploded into
(rule, column) pairs and counted with a map-side combining aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values the gender column may hold; case and blanks matter.
GENDERS = ["male", "female", "others"]


@dataclass(frozen=True)
class TableRules:
    """The constraints of one table: columns that must be filled, length limits,
    exact lengths, the gender domain and references to parent tables."""

    columns: list[str]
    not_null: list[str]
    max_length: dict[str, int]
    exact_length: dict[str, int] = field(default_factory=dict)
    domain: dict[str, list[str]] = field(default_factory=dict)
    references: dict[str, str] = field(default_factory=dict)


RULES = {
    "parties": TableRules(
        columns=["id", "name"], not_null=["id", "name"],
        max_length={"id": 255, "name": 255}),
    "constituencies": TableRules(
        columns=["id", "name", "state"], not_null=["id", "name", "state"],
        max_length={"id": 255, "name": 255, "state": 255}),
    "candidates": TableRules(
        columns=["id", "name", "gender", "age", "photo_url", "party_id", "constituency_id"],
        not_null=["id", "name", "age"],
        max_length={"id": 255, "name": 255, "gender": 10, "photo_url": 255, "party_id": 255,
                    "constituency_id": 255},
        domain={"gender": GENDERS},
        references={"party_id": "parties", "constituency_id": "constituencies"}),
    "voters": TableRules(
        columns=["id", "name", "gender", "age", "city", "state", "pincode", "phone_number",
                 "constituency_id"],
        not_null=["id", "name", "age"],
        max_length={"id": 255, "name": 255, "gender": 10, "city": 255, "state": 255,
                    "pincode": 10, "constituency_id": 255},
        exact_length={"phone_number": 10},
        domain={"gender": GENDERS},
        references={"constituency_id": "constituencies"}),
}
# Parents first, so references resolve against rows already loaded.
LOAD_ORDER = ["parties", "constituencies", "candidates", "voters"]
# Columns reported by the NOT NULL check (keys are reported by the key check).
NOT_NULL_REPORTED = {"parties": ["name"], "constituencies": ["name", "state"],
                     "candidates": ["name", "age"], "voters": ["name", "age"]}


def _explode_hits(df: DataFrame, hits: list, table: str, out: str) -> DataFrame:
    """One row per (input row, hit) where ``hits`` are struct-or-NULL columns."""
    return df.select(F.lit(table).alias("table_name"), F.col("id"),
                     F.explode(F.array_compact(F.array(*hits))).alias(out))


def check_not_null(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """(table_name, id, column_name, violating_rows) for NULLs in ``columns``."""
    hits = [F.when(F.col(c).isNull(), F.lit(c)) for c in columns]
    return (_explode_hits(df, hits, table, "column_name")
            .groupBy("table_name", "id", "column_name")
            .agg(F.count(F.lit(1)).alias("violating_rows")))


def check_domain(df: DataFrame, table: str, column: str, allowed: list[str]) -> DataFrame:
    """(table_name, id, value, violating_rows) for non-NULL values outside ``allowed``."""
    bad = df.filter(F.col(column).isNotNull() & ~F.col(column).isin(allowed))
    return (bad.groupBy(F.lit(table).alias("table_name"), "id", F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("violating_rows")))


def _length_hits(rules: TableRules) -> list:
    hits = []
    for column, limit in rules.max_length.items():
        n = F.char_length(F.col(column))
        hits.append(F.when(n > limit, F.struct(F.lit(column).alias("column_name"),
                                                 n.cast("int").alias("length"))))
    for column, size in rules.exact_length.items():
        n = F.char_length(F.col(column))
        hits.append(F.when(n != size, F.struct(F.lit(column).alias("column_name"),
                                                 n.cast("int").alias("length"))))
    return hits


def check_length(df: DataFrame, table: str, rules: TableRules) -> DataFrame:
    """(table_name, id, column_name, length, violating_rows); lengths count characters."""
    return (_explode_hits(df, _length_hits(rules), table, "hit")
            .groupBy("table_name", "id", F.col("hit.column_name").alias("column_name"),
                     F.col("hit.length").alias("length"))
            .agg(F.count(F.lit(1)).alias("violating_rows")))


def check_primary_key(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """(table_name, id, row_count, versions) for ids on two or more rows.

    Rows are first counted per full row (NULLs equal), then per id, so both
    aggregations combine map-side.
    """
    per_version = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    return (per_version.groupBy("id")
            .agg(F.sum("n").cast("bigint").alias("row_count"),
                 F.count(F.lit(1)).alias("versions"))
            .filter("row_count >= 2")
            .select(F.lit(table).alias("table_name"), "id", "row_count", "versions"))


def check_foreign_key(child: DataFrame, table: str, column: str, parent_keys: DataFrame,
                      id_column: str = "id", report_column: str | None = None) -> DataFrame:
    """(table_name, id, column_name, missing_value, violating_rows) for references
    that do not resolve. NULL references pass. ``parent_keys`` has one column ``key``."""
    refs = child.filter(F.col(column).isNotNull())
    missing = refs.join(parent_keys.select(F.col("key").alias(column)),
                        column, "left_anti")
    return (missing.groupBy(F.lit(table).alias("table_name"), F.col(id_column).alias("id"),
                            F.lit(report_column or column).alias("column_name"),
                            F.col(column).alias("missing_value"))
            .agg(F.count(F.lit(1)).alias("violating_rows")))


def first_row_rule(rules: TableRules) -> F.Column:
    """The first per-row rule a row breaks, or NULL: NOT NULL, domain, length."""
    checks = [(F.col(c).isNull(), f"not_null:{c}") for c in rules.not_null]
    for column, allowed in rules.domain.items():
        checks.append((F.col(column).isNotNull() & ~F.col(column).isin(allowed),
                       f"domain:{column}"))
    for column, limit in rules.max_length.items():
        checks.append((F.char_length(F.col(column)) > limit, f"max_length:{column}"))
    for column, size in rules.exact_length.items():
        checks.append((F.char_length(F.col(column)) != size, f"exact_length:{column}"))
    rule = F.lit(None).cast("string")
    for cond, name in reversed(checks):
        rule = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(rule)
    return rule


def validate_rows(df: DataFrame, rules: TableRules,
                  parents: dict[str, DataFrame]) -> DataFrame:
    """Every distinct input row with ``copies`` (its multiplicity) and ``rule``: the
    first rule it breaks, NULL when it loads.

    Rule order: per-row rules, then ``conflicting_versions`` (the id occurs on
    rows that differ; all of them are rejected), then unresolved references to
    the loaded parent keys in ``parents`` (one column ``key`` each, no key twice).
    """
    versions = df.groupBy(*rules.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_id = versions.groupBy("id").agg(F.count(F.lit(1)).alias("id_versions"))
    out = (versions.join(per_id, versions["id"].eqNullSafe(per_id["id"]), "left")
           .drop(per_id["id"])
           .withColumn("rule", first_row_rule(rules)))
    out = out.withColumn("rule", F.coalesce(
        F.col("rule"), F.when(F.col("id_versions") > 1, F.lit("conflicting_versions"))))
    for column, parent in rules.references.items():
        keys = parents[parent].select(F.col("key").alias(f"_{column}_key"),
                                      F.lit(True).alias(f"_{column}_ok"))
        out = (out.join(keys, out[column] == keys[f"_{column}_key"], "left")
               .withColumn("rule", F.coalesce(F.col("rule"), F.when(
                   F.col(column).isNotNull() & F.col(f"_{column}_ok").isNull(),
                   F.lit(f"unresolved:{column}"))))
               .drop(f"_{column}_key", f"_{column}_ok"))
    return out.drop("id_versions")
