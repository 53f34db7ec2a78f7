"""Validation of key, NOT NULL and CHECK constraints, which Parquet tables don't enforce.

Each check returns a report with one row per ``rule``, its ``violations`` count and a ``passed`` flag.
``enforce`` raises an error if any rule in a report failed.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    when,
)

from rookery.functions import ColumnOrName
from rookery.functions.labels import flag
from rookery.operators.aggregates import stack, union_all, value_counts
from rookery.operators.joins import lookup_join
from rookery.runtime import fits_broadcast, materialize

# Maps each rule name to a condition that is true for violating rows. A null result is not a violation.
RowRules = Mapping[str, Column]


class RuleViolation(ValueError):
    """Raised when rows violate one or more rules. ``violations`` holds the count per rule."""

    def __init__(self, violations: Mapping[str, int]) -> None:
        self.violations = dict(sorted(violations.items()))
        super().__init__(
            "broken rules: "
            + ", ".join(f"{rule} ({n})" for rule, n in self.violations.items())
        )


@dataclass(frozen=True)
class ForeignKey:
    """Requires every non-null value of ``column`` to exist in the ``parent_key`` column of table ``parent``."""

    column: str
    parent: str
    parent_key: str

    @property
    def rule(self) -> str:
        """The rule name used for this foreign key in validation reports."""
        return f"{self.column}_parent"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema (column names and SQL types) and constraints.

    Columns are NOT NULL unless listed in ``nullable``. ``checks`` maps rule names to SQL conditions;
    as with a SQL CHECK constraint, a row passes unless the condition is false.
    """

    name: str
    columns: Mapping[str, str]
    key: str
    checks: Mapping[str, str] = field(default_factory=dict)
    foreign_keys: Sequence[ForeignKey] = ()
    defaults: Mapping[str, int | float | str | bool] = field(default_factory=dict)
    nullable: Sequence[str] = ()

    @property
    def required(self) -> list[str]:
        """The names of the non-nullable columns."""
        return [name for name in self.columns if name not in self.nullable]

    @property
    def parent_names(self) -> list[str]:
        """The distinct table names referenced by the foreign keys."""
        return list(dict.fromkeys(fk.parent for fk in self.foreign_keys))

    @property
    def keys_by_target(self) -> dict[tuple[str, str], list[ForeignKey]]:
        """The foreign keys, grouped by referenced table and column."""
        groups = {}
        for fk in self.foreign_keys:
            groups.setdefault((fk.parent, fk.parent_key), []).append(fk)
        return groups

    def row_rules(self) -> RowRules:
        """Return the row-level rules: the NOT NULL and CHECK constraints."""
        return {**not_null_rules(self.required), **check_rules(self.checks)}

    def describe(self) -> dict:
        """Return the constraints as a dict to store in the table's metadata."""
        return {
            "primary_key": self.key,
            "not_null": self.required,
            "checks": dict(self.checks),
            "foreign_keys": [asdict(fk) for fk in self.foreign_keys],
            "defaults": dict(self.defaults),
        }


def not_null_rules(columns: Iterable[str]) -> RowRules:
    """Build a ``not_null_<column>`` rule for each column."""
    return {f"not_null_{name}": isnull(name) for name in columns}


def check_rules(checks: Mapping[str, str]) -> RowRules:
    """Build a rule for each SQL condition that rows must satisfy."""
    return {rule: expr(f"NOT ({condition})") for rule, condition in checks.items()}


def violates_any(rules: RowRules) -> Column:
    """Return a non-null flag indicating whether a row violates at least one rule."""
    has_violation = lit(False)
    for condition in rules.values():
        has_violation = has_violation | condition
    return flag(has_violation)


def violated_rule_names(rules: RowRules) -> Column:
    """Return the comma-separated names of the rules that a row violates."""
    return concat_ws(
        ", ", *(when(condition, rule) for rule, condition in rules.items())
    )


def filter_valid_rows(
    df: DataFrame, required_cols: Iterable[str], checks: Mapping[str, str]
) -> DataFrame:
    """Keep rows whose required columns are non-null and whose checks are all true. Supports predicate pushdown."""
    conditions = [
        *(f"`{name}` IS NOT NULL" for name in required_cols),
        *checks.values(),
    ]
    return df.filter(" AND ".join(f"({condition})" for condition in conditions))


def violating_rows(df: DataFrame, rules: RowRules) -> DataFrame:
    """Return the invalid rows, with the violated rules listed in a ``reason`` column."""
    return df.filter(violates_any(rules)).withColumn(
        "reason", violated_rule_names(rules)
    )


def conform_to_spec(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select and cast the spec's columns by name. Missing columns get their default; explicit nulls are preserved."""
    input_cols = set(df.columns)
    return df.select(
        [
            (col(name) if name in input_cols else lit(spec.defaults.get(name)))
            .cast(sql_type)
            .alias(name)
            for name, sql_type in spec.columns.items()
        ]
    )


def mark_orphans(
    df: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame],
    spread_by: Sequence[ColumnOrName],
) -> tuple[DataFrame, RowRules]:
    """Look up each foreign key in its parent table, whose keys must be unique.

    Returns the rows with a marker column per foreign key, and the rules that evaluate those markers. A parent too
    large to broadcast is joined to the distinct key values only, so rows aren't shuffled unless many keys are missing.
    """
    marked_df, rules = df, {}
    for (parent, parent_key), foreign_keys in spec.keys_by_target.items():
        lookup_df = parents[parent].select(parent_key)
        use_orphan_lookup = not fits_broadcast(lookup_df)
        if use_orphan_lookup:
            lookup_df = materialize(
                _find_missing_parent_keys(df, foreign_keys, lookup_df).select(
                    parent_key
                )
            )
        for fk in foreign_keys:
            marker_col = f"_listed_{fk.rule}"
            rules[fk.rule] = (
                isnotnull(marker_col)
                if use_orphan_lookup
                else isnotnull(fk.column) & isnull(marker_col)
            )
            markers_df = lookup_df.select(
                col(parent_key).alias(fk.column), lit(True).alias(marker_col)
            )
            marked_df = lookup_join(
                marked_df, markers_df, fk.column, spread_by=spread_by, profile=df
            )
    return marked_df, {fk.rule: rules[fk.rule] for fk in spec.foreign_keys}


def _find_missing_parent_keys(
    df: DataFrame, foreign_keys: Sequence[ForeignKey], parent_df: DataFrame
) -> DataFrame:
    """Return the key values missing from the shared parent table, with row counts per rule, in one scan and join."""
    parent_key = foreign_keys[0].parent_key
    if len(foreign_keys) == 1:
        key_counts_df = value_counts(
            df, col(foreign_keys[0].column).alias(parent_key), name=foreign_keys[0].rule
        )
    else:
        stacked_df = df.select(
            stack(*({parent_key: fk.column, fk.rule: lit(True)} for fk in foreign_keys))
        )
        key_counts_df = stacked_df.groupBy(parent_key).agg(
            *(count(fk.rule).alias(fk.rule) for fk in foreign_keys)
        )
    return key_counts_df.filter(isnotnull(parent_key)).join(
        parent_df, parent_key, "left_anti"
    )


def report(df: DataFrame, violations: Mapping[str, Column]) -> DataFrame:
    """Build a validation report from one aggregate expression per rule, in a single pass."""
    counts = map_from_arrays(lit(list(violations)), array(*violations.values()))
    report_df = df.agg(counts.alias("counts")).select(
        explode("counts").alias("rule", "violations")
    )
    return report_df.fillna(0).withColumn("passed", col("violations") == 0)


def row_violations(rules: RowRules) -> dict[str, Column]:
    """Return an aggregate per rule that counts the rows violating it."""
    return {rule: count_if(condition) for rule, condition in rules.items()}


def key_violations(key: str) -> Column:
    """Return an aggregate that counts null keys and duplicates beyond each key's first occurrence.

    Every key is shuffled along with all other aggregates in the same report, so keep those to a minimum.
    """
    return count("*") - count_distinct(key)


def size_violations(expected_rows: int) -> Column:
    """Return an aggregate for the absolute difference between the actual and expected row counts."""
    return F.abs(count("*") - expected_rows)


def check_foreign_key(
    df: DataFrame, foreign_key: ForeignKey | Sequence[ForeignKey], parent_df: DataFrame
) -> DataFrame:
    """Report orphan row counts for one foreign key, or for several that reference the same column.

    Rows are pre-aggregated by key value, so hot keys don't skew the join.
    """
    foreign_keys = [foreign_key] if isinstance(foreign_key, ForeignKey) else foreign_key
    return report(
        _find_missing_parent_keys(df, foreign_keys, parent_df),
        {fk.rule: F.sum(fk.rule) for fk in foreign_keys},
    )


def check_table(
    df: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame] | None = None,
    *,
    clashing: DataFrame | None = None,
    expected_rows: int | None = None,
) -> DataFrame:
    """Report on all of a table's constraints. For an append, ``clashing`` holds the stored rows with conflicting keys."""
    violations = row_violations(spec.row_rules())
    if expected_rows is not None:
        violations["row_count"] = size_violations(expected_rows)
    reports = [
        report(df, violations),
        report(df, {"primary_key": key_violations(spec.key)}),
    ]
    reports += [
        check_foreign_key(df, foreign_keys, parents[parent])
        for (parent, _), foreign_keys in spec.keys_by_target.items()
    ]
    if clashing is not None:
        reports.append(report(clashing, {"key_already_stored": count("*")}))
    return union_all(reports).withColumn("rule", concat(lit(f"{spec.name}."), "rule"))


def get_violation_counts(report_df: DataFrame) -> dict[str, int]:
    """Return the violation count of each failed rule in a report."""
    return dict(report_df.filter(~col("passed")).select("rule", "violations").collect())


def enforce(report_df: DataFrame) -> None:
    """Raise ``RuleViolation`` listing the failed rules, if the report has any."""
    if violations := get_violation_counts(report_df):
        raise RuleViolation(violations)
