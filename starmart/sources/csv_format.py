"""CSV feed format definitions: schema, field patterns and record boundaries."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from starmart.functions.sql import identifier

# Possessive quantifiers match text of any length without backtracking.
QUOTED_TEXT = '(?:[^"]++|"")*+'
FIELD = f'(?:"{QUOTED_TEXT}"|[^",]*+)'

# Sentinel values for CsvFormat.record_start. OUTSIDE_QUOTES is not a valid regular expression.
EVERY_LINE = ""
BY_QUOTES = None
OUTSIDE_QUOTES = "*outside quotes*"


@dataclass(frozen=True)
class FieldType:
    """A SQL type and its validation pattern. Casts alone are too lenient: they accept ``' 7'`` and ``'NaN'``."""

    sql_type: str
    pattern: str

    def fits(self, expr: str) -> str:
        """Return a SQL predicate that checks whether the SQL expression ``expr`` fully matches this type's pattern."""
        return f"{expr} RLIKE r'\\A(?:{self.pattern})\\z'"


# Match only valid calendar dates and times. February 29 is handled separately and requires a leap year.
_MONTH_AND_DAY = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_DATE = rf"(?:(?!0000)\d{{4}}-(?:{_MONTH_AND_DAY})|(?:\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)-02-29)"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Listed in order of precedence for type inference. "string" is omitted because it accepts any value.
FIELD_TYPES = {
    "boolean": FieldType("BOOLEAN", "(?i)true|false"),
    "bigint": FieldType("BIGINT", r"-?\d{1,18}"),
    "double": FieldType("DOUBLE", r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"),
    "date": FieldType("DATE", _DATE),
    "timestamp": FieldType("TIMESTAMP_NTZ", f"{_DATE} {_TIME}"),
}


@dataclass(frozen=True)
class CsvFormat:
    """Expected schema and parsing options for UTF-8 CSV files with one header line.

    Attributes:
        columns: Maps each column name to ``"string"`` or a key of ``FIELD_TYPES``. Columns are matched by header
            name in each file; extra columns are ignored and missing columns are null.
        record_start: How record boundaries are detected. ``EVERY_LINE`` treats each line as a record.
            ``BY_QUOTES`` allows a multiline quoted field if its quotes are balanced. ``OUTSIDE_QUOTES`` always
            extends a quoted field to the next unescaped quote. Any other value is a regular expression matching
            the start of each record's first line. This is the safest option for free text: quotes are ignored
            when finding boundaries, so two stray quotes cannot be mistaken for a pair.
        by_position: Match columns by position and ignore the header names.
    """

    columns: Mapping[str, str]
    record_start: str | None = EVERY_LINE
    by_position: bool = False

    def __post_init__(self) -> None:
        unknown_types = set(self.columns.values()) - {"string", *FIELD_TYPES}
        if unknown_types:
            raise ValueError(f"unknown CSV column types: {sorted(unknown_types)}")

    @property
    def names(self) -> list[str]:
        """The column names in order."""
        return list(self.columns)

    @property
    def ddl(self) -> str:
        """The Spark schema of the typed rows, as a DDL string."""
        types = {dtype: field.sql_type for dtype, field in FIELD_TYPES.items()}
        return ", ".join(
            f"{identifier(name)} {types.get(dtype, 'STRING')}"
            for name, dtype in self.columns.items()
        )

    @classmethod
    def positional(cls, width: int) -> CsvFormat:
        """Build a format of ``width`` string columns named ``string_field_<n>``, for files with unreliable headers."""
        return cls(
            {f"string_field_{n}": "string" for n in range(width)}, by_position=True
        )
