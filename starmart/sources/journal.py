"""A durable append-only log of completed work, with one entry per commit, delivery or run."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from starmart.sources.filesystem import Location


class Journal:
    """A directory of sequentially numbered JSON files, each written atomically."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Location(spark, location)
        self._seen = 0

    def count(self) -> int:
        """Return the number of entries. Once any are found, later calls probe for new files instead of listing."""
        number = self._seen or int(
            (self._folder.last_name("[0-9]*.json") or "0").removesuffix(".json")
        )
        while self._seen and self._file(number + 1).exists():
            number += 1
        self._seen = number
        return number

    def entries(self) -> list[dict[str, Any]]:
        """Return all entries, oldest first."""
        return [self.entry(index + 1) for index in range(self.count())]

    def last(self) -> dict[str, Any] | None:
        """Return the latest entry, or ``None`` if the journal is empty."""
        number = self.count()
        return self.entry(number) if number else None

    def entry(self, number: int) -> dict[str, Any]:
        """Return the entry with the given 1-based sequence number."""
        return json.loads(self._file(number).read_text())

    def append(self, entry: Mapping[str, Any], number: int | None = None) -> None:
        """Append an entry. If ``number`` is given, fail if another writer has already used that sequence number."""
        self._file(number or self.count() + 1).create_text(json.dumps(entry))

    def _file(self, number: int) -> Location:
        return Location(self._spark, f"{self._folder.path}/{number:010d}.json")


def entries_to_df(
    spark: SparkSession, entries: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Convert a small collection of JSON-serializable entries to a DataFrame with the given DDL ``schema``."""
    parsed = from_json(
        lit(json.dumps(list(entries))), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))
