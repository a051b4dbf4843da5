"""Column profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starmart.functions.sql import identifier
from starmart.operators.checks import Tables
from starmart.operators.joins import union_all
from starmart.sources.journal import entries_to_df


def _comparable_text(column: str, dtype: str) -> str:
    """Return SQL that casts a column to string while preserving equality. Adding zero normalizes -0.0 to 0.0."""
    return f"CAST({identifier(column)}{' + 0' if dtype in ('float', 'double') else ''} AS STRING)"


def profile_columns(tables: Tables) -> DataFrame:
    """Return the position and exact row, null and distinct non-null counts for each flat column of each table.

    Every table is scanned once, and all tables share one shuffle of partially aggregated values.
    """
    columns, unpivoted_dfs = [], []
    for table, df in tables.items():
        values = ", ".join(_comparable_text(name, dtype) for name, dtype in df.dtypes)
        unpivoted_dfs.append(
            df.selectExpr(f"posexplode(array({values})) AS (place, value)").selectExpr(
                f"place + {len(columns)} AS number", "value"
            )
        )
        columns += [
            {
                "number": len(columns) + index,
                "table_name": table,
                "column_name": name,
                "column_position": index + 1,
            }
            for index, name in enumerate(df.columns)
        ]
    counts = (
        union_all(unpivoted_dfs)
        .groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            expr("count(value) AS distinct_count"),
        )
    )
    schema = "number int, table_name string, column_name string, column_position bigint"
    return (
        entries_to_df(counts.sparkSession, columns, schema)
        .join(counts, "number", "left")
        .drop("number")
        .fillna(0)
    )
