"""Moving between Arrow columns and flat NumPy arrays inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

CACHE_MAX_BYTES = 64 << 20
CACHE_ENTRY_BYTES = 120


def flatten(values: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """The content of strings or binaries without nulls as one array of ``dtype``, and the offsets of each in it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    content = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return content, (bounds - bounds[0]) // content.itemsize


def to_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of :func:`flatten`, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * content.itemsize),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of a row of pieces starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)``, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal ``keys`` starts, and where the last one ends."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches that are sorted by ``keys`` so that no group spans two, each with the offsets of its groups.

    The caller must have bounded the size of a group.
    """
    rest = None
    for batch in batches:
        rest = batch if rest is None else pa.concat_batches([rest, batch])
        offsets = run_offsets(
            *(rest[key].to_numpy(zero_copy_only=False) for key in keys)
        )
        if len(offsets) > 2:
            yield rest.slice(0, offsets[-2]), offsets[:-1]
            rest = rest.slice(offsets[-2])
    if rest:
        yield rest, np.array([0, len(rest)])


def map_and_concat_fragments(
    function: Callable[[pa.Array], pa.Array], fragments: pa.Array, offsets: np.ndarray
) -> pa.Array:
    """For each text, which is the fragments between two ``offsets``, their binary results joined in order.

    ``function`` gets each distinct fragment once.
    """
    coded = fragments.dictionary_encode()
    content, starts = flatten(function(coded.dictionary).take(coded.indices))
    return to_binary_array(content, starts[offsets])


class FragmentMemo(dict):
    """A function of text fragments that remembers its results, and starts afresh when they fill ``max_bytes``."""

    def __init__(
        self, function: Callable[[bytes], bytes], max_bytes: int = CACHE_MAX_BYTES
    ):
        self._function = function
        self._max_bytes = max_bytes
        self._bytes = 0

    def __missing__(self, fragment: bytes) -> bytes:
        if self._bytes > self._max_bytes:
            self.clear()
            self._bytes = 0
        result = self[fragment] = self._function(fragment)
        self._bytes += CACHE_ENTRY_BYTES + len(fragment) + len(result)
        return result

    def __call__(self, fragments: pa.Array) -> pa.Array:
        distinct = fragments.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return pa.array(list(map(self.__getitem__, distinct)), pa.large_binary())
