"""Row rules, dead-letter splits, file gates and column contracts.

A rule is ``(name, failed, message)``: ``failed`` is a boolean column that is true when
the row breaks the rule (a NULL result counts as a failure) and ``message`` the text to
record.  Every output is computed in one pass; rows are never collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tessera.functions.text import full_match


@dataclass
class Rule:
    name: str
    failed: Column
    message: Column | None = None

    def fails(self) -> Column:
        return F.coalesce(self.failed, F.lit(True))


def with_errors(df: DataFrame, rules: list[Rule], out: str = "_errors", first_only: bool = False) -> DataFrame:
    """Add an array of the messages (or names) of every failed rule; empty when valid."""
    errs = F.array_compact(F.array(*[F.when(r.fails(), r.message if r.message is not None else F.lit(r.name))
                                     for r in rules]))
    if first_only:
        errs = F.slice(errs, 1, 1)
    return df.withColumn(out, errs)


def split_valid(df: DataFrame, rules: list[Rule], first_only: bool = False) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, one rejected row per failed rule with ``error_message``)."""
    tagged = with_errors(df, rules, first_only=first_only)
    valid = tagged.where(F.size("_errors") == 0).drop("_errors")
    rejected = tagged.where(F.size("_errors") > 0) \
        .select(F.explode("_errors").alias("error_message"), *df.columns)
    return valid, rejected


def gate_files(df: DataFrame, rules: list[Rule], file_col: str) -> tuple[DataFrame, DataFrame]:
    """Accept or reject whole files: one failing row rejects its file.

    Returns (rows of accepted files, per-file report).  The report keeps one boolean per
    rule per file, so its size does not depend on how many rows a file holds.
    """
    flags = [F.max(F.when(r.fails(), 1).otherwise(0)).alias(f"_f{i}") for i, r in enumerate(rules)]
    bad = F.greatest(*[F.when(r.fails(), 1).otherwise(0) for r in rules]) if len(rules) > 1 \
        else F.when(rules[0].fails(), 1).otherwise(0)
    names_sorted = sorted(range(len(rules)), key=lambda i: rules[i].name)
    report = (df.groupBy(file_col)
                .agg(F.count(F.lit(1)).alias("row_count"), F.sum(bad).cast("long").alias("bad_rows"), *flags)
                .select(file_col, "row_count", "bad_rows", (F.col("bad_rows") == 0).alias("accepted"),
                        F.array_compact(F.array(*[F.when(F.col(f"_f{i}") == 1, F.lit(rules[i].name))
                                                  for i in names_sorted])).alias("failed_rules")))
    accepted = df.join(report.where("accepted").select(file_col), file_col, "left_semi")
    return accepted, report


@dataclass
class ColumnSpec:
    name: str
    type: DataType
    required: bool
    pattern: str | None = None


NAME_RULE = r"^[a-zA-Z0-9_]+$"


def check_contract(df: DataFrame, contract: list[ColumnSpec]) -> DataFrame:
    """One row per contract column: present, type_ok, name_ok, null and pattern violations.

    Violations are counted over every row in a single aggregate pass.
    """
    import re
    have = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, spec in enumerate(contract):
        present = spec.name in have
        if present and spec.required:
            aggs.append(F.count_if(F.col(spec.name).isNull()).alias(f"_n{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"_n{i}"))
        if present and spec.pattern:
            aggs.append(F.count_if(F.col(spec.name).isNotNull()
                                   & ~full_match(F.col(spec.name).cast("string"), spec.pattern)).alias(f"_p{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"_p{i}"))
    counts = df.agg(*aggs)
    rows = [F.struct(F.lit(s.name).alias("column_name"),
                     F.lit(s.name in have).alias("present"),
                     F.lit(s.name in have and have[s.name] == s.type).alias("type_ok"),
                     F.lit(re.fullmatch(NAME_RULE[1:-1], s.name) is not None).alias("name_ok"),
                     F.col(f"_n{i}").alias("null_violations"),
                     F.col(f"_p{i}").alias("pattern_violations"))
            for i, s in enumerate(contract)]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def require_keys_rule(data: str, keys: list[str]) -> Rule:
    """The JSON text carries every key (presence only; a null value passes)."""
    from tessera.functions.messages import has_keys
    return Rule("required_keys", ~has_keys(F.col(data), keys), F.lit("Invalid message"))
