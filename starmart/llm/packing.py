"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing.

:func:`split_documents` splits documents into pieces that fit a sequence, :func:`pack_pieces` assigns each piece a
sequence and offset, and :func:`assemble_sequences` concatenates the token ids. Ids are stored as little-endian
uint32 values in a binary column, the format that training code memory-maps.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from starmart.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from starmart.llm.bpe import ByteBpe
from starmart.llm.documents import sanitized_text
from starmart.llm.tasks import Batches, Columns, map_partitions, slice_batches
from starmart.llm.vocabulary import TokenizerFile

SEQUENCE_LENGTH = 2048
MAX_OPEN_BINS = 4096


def split_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize and split documents into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, zero-based ``piece``, ``start`` in the document, ``length`` and ``ids``.

    ``eos_id`` is appended to every document, so a null or empty text yields one piece of length 1. Only documents
    longer than ``capacity`` are split: the first piece holds the remainder, and the others are full. Duplicate
    rows each produce their own pieces.
    """
    tokenizer_file = TokenizerFile(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            ids, offsets = tokenizer_file.parsed(ByteBpe).encode(batch["text"])
            n_full, remainder = np.divmod(np.diff(offsets), capacity)
            row_index = np.repeat(np.arange(len(batch)), n_full + 1)
            piece_index = concat_ranges(0, n_full + 1)
            first_length = remainder[row_index] + 1
            length = np.where(piece_index == 0, first_length, capacity)
            start = first_length + piece_index * capacity - length
            binary_ids = to_binary_array(
                np.insert(ids, offsets[1:], eos_id), lengths_to_offsets(length)
            )
            yield batch["doc_id"].take(
                row_index
            ), piece_index, start, length, binary_ids

    schema = "piece int, start long, length long, ids binary"
    return map_partitions(
        docs.select("doc_id", sanitized_text()),
        tokenize_and_split,
        schema,
        keep=["doc_id"],
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, open_bins: int = MAX_OPEN_BINS
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, replacing any existing columns with those names.

    Pieces are hash-partitioned, so every task sees the same length distribution regardless of corpus order. Each
    task packs in a single pass with at most ``open_bins`` bins open and never reassigns a piece. Pieces are packed
    in chunks sorted by descending length, so that short pieces fill the remaining gaps. The order depends only on
    row contents, ties included, so a retried task produces the same assignments.
    """
    df = pieces.drop("sequence_id", "offset")
    keep = df.columns
    row_hash = xxhash64(
        "doc_id",
        "piece",
        "length",
        *(name for name, dtype in df.dtypes if "map<" not in dtype),
    )
    partitioned = df.repartition(row_hash).sortWithinPartitions(
        row_hash, "doc_id", "piece"
    )

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        bins = OpenBins(capacity, open_bins)
        for batch in batches:
            for start in range(0, len(batch), open_bins):
                chunk = batch.slice(start, open_bins).sort_by(
                    [("length", "descending")]
                )
                assignments = map(
                    bins.place,
                    chunk["length"].to_pylist(),
                    chunk["sequence_id"].to_pylist(),
                )
                yield [
                    *chunk.select(keep).columns,
                    *map(list, zip(*assignments, strict=True)),
                ]

    with_candidate_ids = partitioned.withColumn(
        "sequence_id", monotonically_increasing_id()
    )
    return map_partitions(
        with_candidate_ids, pack_partition, "sequence_id long, offset long", keep
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``: concatenated ``ids`` and its pieces' ordered ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece)
    ).alias("ids")
    boundaries = col("pieces.doc_id").alias("doc_ids"), col("pieces.offset").alias(
        "offsets"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", ids, *boundaries)
    )


class OpenBins:
    """Tracks up to ``max_open`` partly filled bins. Bit ``n`` of the bitset is set if any bin has ``n`` free slots."""

    def __init__(self, capacity: int, max_open: int):
        self._capacity, self._limit = capacity, max_open
        self._bitset = 0
        self._by_free_space: dict[int, list[int]] = defaultdict(list)
        self._open = 0

    def place(self, length: int, new_bin_id: int) -> tuple[int, int]:
        """Assign a piece to the best-fit bin and return the bin id and offset.

        If no bin fits, start ``new_bin_id``, closing the fullest bin if needed to stay within the limit.
        """
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens has no place in a sequence of {self._capacity}"
            )
        if fit_mask := self._bitset >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if self._open == self._limit and length < self._capacity:
                self._take(_lowest_set_bit(self._bitset))
            free_space, bin_id = self._capacity, new_bin_id
        if free_space > length:
            self._by_free_space[free_space - length].append(bin_id)
            self._bitset |= 1 << (free_space - length)
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_free_space[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
