"""Data quality checks. A check queries for rows that violate a rule, and passes if there are none."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from starmart.functions.sql import identifier, format_identifiers, text_literal
from starmart.operators.joins import skew_join, union_all
from starmart.operators.skew import broadcast_if_small

Tables = Mapping[str, DataFrame]

WEIGHT = "_weight"


@dataclass(frozen=True)
class CountSpec:
    """Specifies a count of the ``table`` rows matching ``where``, grouped by the SQL string expression ``key``.

    If ``clears`` is set, matching rows mark their key as valid instead of being counted.
    """

    table: str
    where: str
    key: str = "CAST(NULL AS STRING)"
    clears: bool = False


@dataclass(frozen=True)
class Check(ABC):
    """A rule on ``columns`` of ``table`` whose violations can be listed, or counted in a batch with other checks."""

    table: str
    name: str
    columns: tuple[str, ...]

    @abstractmethod
    def violations(self, tables: Tables) -> DataFrame:
        """Return one row per failure."""

    @abstractmethod
    def tallies(self) -> list[CountSpec]:
        """Return the counts that :func:`run_checks` must compute for this check."""

    def failures_per_key(self) -> str:
        """Return a SQL expression for a key's failure count, based on its ``n_rows`` and ``cleared`` columns."""
        return "IF(cleared, 0, n_rows)"


@dataclass(frozen=True)
class RowCheck(Check):
    """Reports one failure for each row matching the SQL condition ``fails_if``."""

    fails_if: str

    def violations(self, tables: Tables) -> DataFrame:
        return tables[self.table].filter(self.fails_if)

    def tallies(self) -> list[CountSpec]:
        return [CountSpec(self.table, self.fails_if)]


@dataclass(frozen=True)
class UniqueCheck(Check):
    """Reports one failure for each duplicated value in the rows matching the SQL condition ``among``."""

    among: str

    def violations(self, tables: Tables) -> DataFrame:
        counts = (
            tables[self.table]
            .filter(self.among)
            .groupBy(*self.columns)
            .agg(expr("count(*) AS occurrences"))
        )
        return counts.filter("occurrences > 1")

    def tallies(self) -> list[CountSpec]:
        key_parts = [f"CAST({identifier(column)} AS STRING)" for column in self.columns]
        # Length-prefix each value so it cannot collide with the null marker or merge with the next value.
        composite_key = " || ".join(
            f"coalesce(octet_length({part}) || ':' || {part}, '-')"
            for part in key_parts
        )
        return [
            CountSpec(
                self.table,
                self.among,
                composite_key if len(key_parts) > 1 else key_parts[0],
            )
        ]

    def failures_per_key(self) -> str:
        return "IF(n_rows > 1, 1, 0)"


@dataclass(frozen=True)
class RelationshipCheck(Check):
    """Reports one failure for each row whose non-null foreign key is not in the parent. Column types must match."""

    parent: str
    parent_column: str

    def violations(self, tables: Tables) -> DataFrame:
        column = format_identifiers(self.columns)
        parent_keys = (
            tables[self.parent]
            .selectExpr(f"{identifier(self.parent_column)} AS {column}")
            .distinct()
        )
        return skew_join(
            tables[self.table].filter(f"{column} IS NOT NULL"),
            parent_keys,
            self.columns,
            "left_anti",
        )

    def tallies(self) -> list[CountSpec]:
        sides = [
            (self.table, format_identifiers(self.columns), False),
            (self.parent, identifier(self.parent_column), True),
        ]
        return [
            CountSpec(table, f"{key} IS NOT NULL", f"CAST({key} AS STRING)", clears)
            for table, key, clears in sides
        ]


def not_null(table: str, column: str) -> RowCheck:
    """Require a non-null value in every row. Empty strings pass."""
    return RowCheck(table, "not_null", (column,), f"{identifier(column)} IS NULL")


def unique(table: str, column: str) -> UniqueCheck:
    """Require unique values in ``column``. Nulls are ignored."""
    return UniqueCheck(table, "unique", (column,), f"{identifier(column)} IS NOT NULL")


def unique_combination(table: str, *columns: str) -> UniqueCheck:
    """Require unique combinations of ``columns``. Nulls compare equal."""
    return UniqueCheck(table, "unique_combination", columns, "true")


def relationships(
    table: str, column: str, parent: str, parent_column: str | None = None
) -> RelationshipCheck:
    """Require every non-null value to exist in the parent table, by default in the column of the same name."""
    return RelationshipCheck(
        table, "relationships", (column,), parent, parent_column or column
    )


def accepted_values(table: str, column: str, values: Sequence[object]) -> RowCheck:
    """Require an exact match with one of ``values``. Nulls pass."""
    literals = ", ".join(text_literal(str(value)) for value in values)
    return RowCheck(
        table,
        "accepted_values",
        (column,),
        f"STRING({identifier(column)}) NOT IN ({literals})",
    )


def accepted_range(
    table: str,
    column: str,
    min_value: float | None = None,
    max_value: float | None = None,
    inclusive: bool = True,
    name: str = "accepted_range",
) -> RowCheck:
    """Require a number within the bounds. Nulls pass; NaN fails, although Spark sorts it above every number."""
    value = identifier(column)
    below, above = ("<", ">") if inclusive else ("<=", ">=")
    bounds = {below: min_value, above: max_value}
    out_of_range = [
        f"{value} {op} {bound}" for op, bound in bounds.items() if bound is not None
    ]
    return RowCheck(
        table, name, (column,), " OR ".join([*out_of_range, f"isnan({value})"])
    )


def flag_orphans(
    df: DataFrame, parents: Mapping[str, DataFrame], values_in: DataFrame | None = None
) -> DataFrame:
    """Add a ``_lacks_<column>`` flag for each ``column: parent``, true if a non-null value is missing from the parent.

    Orphan keys are computed from the distinct values, so ``df`` is shuffled only if there are too many to broadcast.
    If ``df`` is expensive to compute, pass a table with the same values in these columns as ``values_in``.
    """
    flagged = df
    for column, parent in parents.items():
        flag = f"_lacks_{column}"
        values = (
            (df if values_in is None else values_in).select(column).dropna().distinct()
        )
        orphan_keys = values.join(
            parent.select(column).distinct(), column, "left_anti"
        ).withColumn(flag, lit(True))
        flagged = skew_join(flagged, broadcast_if_small(orphan_keys), column).fillna(
            False, flag
        )
    return flagged


def find_rule_violations(
    df: DataFrame, rules: Mapping[str, str], label_col: str
) -> DataFrame:
    """Return each row once per ``name: SQL condition`` it matches, with the name in ``label_col``. Uses one scan."""
    labels = ", ".join(
        f"IF({condition}, {text_literal(name)}, NULL)"
        for name, condition in rules.items()
    )
    violations = df.filter(
        " OR ".join(f"({condition})" for condition in rules.values())
    )
    return violations.selectExpr(
        f"explode(array({labels})) AS {label_col}", "*"
    ).filter(f"{label_col} IS NOT NULL")


def run_checks(
    tables: Tables,
    checks: Sequence[Check],
    overrides: Mapping[Check, DataFrame] | None = None,
) -> DataFrame:
    """Return one row per check with its number of ``failures`` and its ``status``.

    Every check reduces to a row count per key, so any number of checks cost one scan per table and one
    shared shuffle. There is no join, and hot keys are partially aggregated before the shuffle.

    ``overrides`` maps a check to a DataFrame to read instead of its table. Each of its rows counts as ``_weight`` rows.
    """
    exprs_by_df = defaultdict(list)
    for index, check in enumerate(checks):
        for spec in check.tallies():
            override = None if spec.clears else (overrides or {}).get(check)
            df, weight = (
                (tables[spec.table], "1L") if override is None else (override, WEIGHT)
            )
            entry = f"named_struct('number', {index}, 'key', {spec.key}, 'clears', {spec.clears}, 'weight', {weight})"
            exprs_by_df[df].append(f"IF({spec.where}, {entry}, NULL)")
    per_key = (
        union_all(
            df.selectExpr(f"inline(array({', '.join(exprs)}))")
            for df, exprs in exprs_by_df.items()
        )
        .filter("number IS NOT NULL")
        .groupBy("number", "key")
        .agg(
            expr("sum(IF(clears, 0, weight)) AS n_rows"),
            expr("bool_or(clears) AS cleared"),
        )
    )
    totals = per_key.selectExpr(
        *(
            f"coalesce(sum({check.failures_per_key()}) FILTER (WHERE number = {index}), 0) AS failures_{index}"
            for index, check in enumerate(checks)
        )
    )
    stack_args = ", ".join(
        ", ".join(
            [
                *map(text_literal, (check.table, check.name, ",".join(check.columns))),
                f"failures_{index}",
            ]
        )
        for index, check in enumerate(checks)
    )
    report = totals.selectExpr(
        f"stack({len(checks)}, {stack_args}) AS (table_name, check_name, column_name, failures)"
    )
    return report.selectExpr("*", "IF(failures = 0, 'pass', 'fail') AS status")
