"""Tests for CSV parsing, validation, schema inference and loading. Inputs are synthetic; many are deliberately corrupted."""

import csv
import gzip
import logging
import random
import re
from datetime import date

import pytest
from starmart.sources.csv_format import FIELD_TYPES, CsvFormat
from starmart.sources.tables import Table
from tests.helpers import at

NOTES_FORMAT = CsvFormat({"id": "bigint", "note": "string"})
MONDAY = at("2024-01-01 03:00")
TUESDAY = at("2024-01-02 03:00")


def write(path, text):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def test_date_pattern_accepts_valid_dates_and_rejects_invalid_dates():
    def is_valid_date(*parts):
        try:
            return bool(date(*parts))
        except ValueError:
            return False

    candidate_dates = [
        (year, month, day)
        for year in (0, 1, 2023, 2024)
        for month in range(14)
        for day in range(33)
    ]
    for parts in [*candidate_dates, *((year, 2, 29) for year in range(10_000))]:
        assert bool(
            re.fullmatch(
                FIELD_TYPES["date"].pattern, "{:04}-{:02}-{:02}".format(*parts)
            )
        ) == is_valid_date(*parts)
