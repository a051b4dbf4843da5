"""Tokenizer files that are read on the driver, broadcast to the executors, and parsed once per worker."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from pathlib import Path
from typing import Any, TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_FILE_BYTES = 64 << 20

_tokenizer_cache: dict[tuple[str, Callable], Any] = {}


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TokenizerFile:
    """A broadcast tokenizer file that tasks can use without access to its path."""

    def __init__(self, spark: SparkSession, path: str):
        content = Path(path).read_bytes()
        if len(content) > MAX_FILE_BYTES:
            raise ValueError(
                f"{path} has {len(content)} bytes, too many for a tokenizer"
            )
        self.digest = hashlib.sha256(content).hexdigest()
        self._content = spark.sparkContext.broadcast(content)

    def parsed(self, parser: Callable[[bytes], T]) -> T:
        """Parse the file's content with ``parser``. Each worker caches the latest result for subsequent tasks."""
        key = (self.digest, parser)
        if key not in _tokenizer_cache:
            _tokenizer_cache.clear()
            _tokenizer_cache[key] = parser(self._content.value)
        return _tokenizer_cache[key]
