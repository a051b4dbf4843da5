"""Byte-level BPE encoding and decoding by forced-boundary splitting.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so a text can be split between
them. These split points, together with the pre-tokenizer's word boundaries, produce short fragments that repeat
throughout a corpus. Each distinct fragment in a batch is encoded once, independently of the others, and the ids are
concatenated. The output is identical to that of the ``tokenizers`` library.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce
from tokenizers import Tokenizer, models, pre_tokenizers

from starmart.llm.arrays import (
    to_binary_array,
    map_and_concat_fragments,
    flatten,
    lengths_to_offsets,
)
from starmart.llm.documents import sanitized_text
from starmart.llm.tasks import Batches, Columns, map_partitions, map_texts
from starmart.llm.vocabulary import TokenizerFile

ID_TYPE = "<u4"

# Bytes that map to their own code point in a byte-level vocabulary. The rest map to code points starting at 256.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Suffixes that the byte-level pre-tokenizer treats as separate words.
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# Vectorized merging takes one iteration per byte, so the rare longer fragments are merged individually with a heap.
SHORT_FRAGMENT_BYTES = 24

UNKNOWN, LETTER, DIGIT, MARK, BLANK = range(5)


def encode_texts(
    docs: DataFrame, tokenizer_path: str, decoded: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, using the byte-level BPE file at ``tokenizer_path``.

    No tokens are added and there is no truncation or padding, so a null or empty text has no ids. A special token's
    string inside a text is encoded as that token. If ``decoded`` is set, the ids are also decoded in the same pass
    into a ``decoded`` column.
    """
    tokenizer_file = TokenizerFile(docs.sparkSession, tokenizer_path)

    def encode_batch(texts: pa.Array) -> Columns:
        codec = tokenizer_file.parsed(ByteBpe)
        ids, offsets = codec.encode(texts)
        id_lists = pa.LargeListArray.from_arrays(offsets, ids.astype(np.int32))
        return [id_lists, codec.decode(ids, offsets)] if decoded else [id_lists]

    return map_texts(
        docs.select("doc_id", sanitized_text()),
        encode_batch,
        "ids array<int>" + ", decoded string" * decoded,
    )


def decode_ids(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``doc_id`` and the ``text`` decoded from its ``ids``, including special tokens.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    tokenizer_file = TokenizerFile(encoded_df.sparkSession, tokenizer_path)

    def decode_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            ids = batch["ids"].values.fill_null(-1).to_numpy()
            yield batch["doc_id"], tokenizer_file.parsed(ByteBpe).decode(
                ids, batch["ids"].offsets.to_numpy()
            )

    ids_df = encoded_df.select("doc_id", coalesce("ids", array()).alias("ids"))
    return map_partitions(ids_df, decode_partition, "text string", keep=["doc_id"])


class ByteBpe:
    """Batch encoder and decoder for byte-level BPE. Token ids are stored as a flat array with per-text offsets."""

    def __init__(self, tokenizer_json: bytes):
        tokenizer = Tokenizer.from_buffer(tokenizer_json)
        _validate_byte_level_tokenizer(tokenizer)
        self._model = tokenizer.model
        self._splitter = tokenizer.pre_tokenizer
        self._specials = {
            token.content.encode(): id_
            for id_, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._special = re.compile(
            b"|".join(map(re.escape, sorted(self._specials, key=len, reverse=True)))
            or b"(?!)"
        )
        self._spelling = {
            byte: 256 + i
            for i, byte in enumerate(sorted({*range(256)} - {*PRINTABLE_BYTES}))
        }

        byte_decoder = {code_point: byte for byte, code_point in self._spelling.items()}
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        tokens = {
            id_: token.translate(byte_decoder).encode("latin-1")
            for token, id_ in vocabulary.items()
        }
        self._never_joined = np.ones(1 << 16, bool)
        self._never_joined[
            [a << 8 | b for token in tokens.values() for a, b in zip(token, token[1:])]
        ] = False
        tokens |= {id_: token for token, id_ in self._specials.items()}
        self.size = max(tokens) + 1
        self._tokens = pa.array(
            [tokens.get(id_, b"") for id_ in range(self.size + 1)], pa.large_binary()
        )

        self._kinds = np.full(0x110000, UNKNOWN, np.uint8)
        self._ascii_kinds = bytes(map(self._kind_of, range(128))).ljust(256, b"\0")

        merges = json.loads(tokenizer_json)["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        left_ids, right_ids, merged_ids = np.array(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        ).T
        self._pairs = pd.Index(left_ids << 32 | right_ids)
        self._merged = merged_ids.astype(ID_TYPE)
        self._byte_ids = np.array(
            [vocabulary[chr(self._spelling.get(byte, byte))] for byte in range(256)],
            ID_TYPE,
        )
        self._byte_ranks = self._ranks(
            *np.meshgrid(self._byte_ids, self._byte_ids, indexing="ij")
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-text offsets. ``texts`` must not contain nulls."""
        return flatten(
            map_and_concat_fragments(self._merge_each, *self.fragments(texts)), ID_TYPE
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode token ids into one string per text."""
        data, byte_offsets = flatten(
            self._tokens.take(np.where((ids >= 0) & (ids < self.size), ids, self.size))
        )
        return [
            text.decode(errors="replace")
            for text in to_binary_array(data, byte_offsets[offsets]).to_pylist()
        ]

    def fragments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at boundaries that no token can span, and return the fragments with per-text offsets."""
        data, offsets = flatten(texts)
        special_spans = list(self._special_spans(data, offsets))
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[offsets] = hard_boundaries[
            np.array(special_spans, np.int64)
        ] = True
        split_mask = self._word_boundaries(data, hard_boundaries)
        split_mask[1:-1] |= self._never_joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        for start, end in special_spans:
            split_mask[start + 1 : end] = False
        split_points = np.flatnonzero(split_mask)
        return to_binary_array(data, split_points), np.searchsorted(
            split_points, offsets
        )

    def _merge_each(self, fragments: pa.Array) -> pa.Array:
        """Return the token ids of each fragment, packed as binary."""
        data, offsets = flatten(fragments)
        is_special = np.asarray(
            pc.is_in(fragments, pa.array(list(self._specials), fragments.type))
        )
        needs_fallback = is_special | (np.diff(offsets) > SHORT_FRAGMENT_BYTES)
        results = [
            (np.array([i]), self._merge_one(fragments[i].as_py())[None])
            for i in np.flatnonzero(needs_fallback)
        ]
        results += self._merge_in_step(
            data, offsets[:-1], np.where(needs_fallback, 0, np.diff(offsets))
        )
        fragment_idx = np.concatenate([indices for indices, _ in results])
        lengths = np.concatenate(
            [np.full(*id_matrix.shape) for _, id_matrix in results]
        )
        ids = np.concatenate([id_matrix.ravel() for _, id_matrix in results])
        return to_binary_array(ids, lengths_to_offsets(lengths)).take(
            np.argsort(fragment_idx)
        )

    def _merge_one(self, fragment: bytes) -> np.ndarray:
        if fragment in self._specials:
            return np.array([self._specials[fragment]], ID_TYPE)
        tokens = self._model.tokenize(
            fragment.decode("latin-1").translate(self._spelling)
        )
        return np.array([token.id for token in tokens], ID_TYPE)

    def _merge_in_step(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Apply vectorized BPE merges, yielding fragment indices and their token id matrix for each output length.

        Fragments of equal length form a matrix. Each iteration applies every row's lowest-ranked merge, then stacks
        the merged rows with the fragments that are one token shorter.
        """
        width = int(lengths.max(initial=1))
        fragment_idx = np.empty(0, np.int64)
        ids = np.empty((0, width), ID_TYPE)
        ranks = np.empty((0, width - 1), np.uint32)
        while True:
            new_idx = np.flatnonzero(lengths == width)
            new_bytes = data[starts[new_idx, None] + np.arange(width)]
            fragment_idx = np.concatenate([fragment_idx, new_idx])
            ids = np.concatenate([ids, self._byte_ids[new_bytes]])
            if width == 1:
                yield fragment_idx, ids
                return
            ranks = np.concatenate(
                [ranks, self._byte_ranks[new_bytes[:, :-1], new_bytes[:, 1:]]]
            )
            merge_pos = ranks.argmin(axis=1)
            min_rank = ranks.take(np.arange(0, ranks.size, width - 1) + merge_pos)
            done = np.flatnonzero(min_rank >= len(self._merged))
            active = np.flatnonzero(min_rank < len(self._merged))
            yield fragment_idx[done], ids[done]

            fragment_idx = fragment_idx[active]
            merge_pos = merge_pos[active]
            rows = np.arange(len(active))
            width = width - 1
            ids = np.delete(ids.take(active, axis=0), rows * (width + 1) + merge_pos)
            ranks = np.delete(ranks.take(active, axis=0), rows * width + merge_pos)
            ids[rows * width + merge_pos] = self._merged[min_rank[active]]
            for left_pos in (merge_pos - 1, merge_pos):
                valid_rows = np.flatnonzero((left_pos >= 0) & (left_pos < width - 1))
                flat_idx = valid_rows * width + left_pos[valid_rows]
                ranks[flat_idx - valid_rows] = self._ranks(
                    ids[flat_idx], ids[flat_idx + 1]
                )
            ids = ids.reshape(len(rows), width)
            ranks = ranks.reshape(len(rows), width - 1)

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each id pair, or the maximum uint32 value if the pair has no merge."""
        ranks = self._pairs.get_indexer(
            (left_ids.astype(np.int64) << 32 | right_ids).ravel()
        )
        return ranks.astype(np.uint32).reshape(left_ids.shape)

    def _special_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        if self._special.search(data.data):
            for start, end in zip(offsets, offsets[1:]):
                yield from (
                    match.span()
                    for match in self._special.finditer(data.data, start, end)
                )

    def _word_boundaries(
        self, data: np.ndarray, hard_boundaries: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the byte offsets at which the byte-level pre-tokenizer starts a word.

        Words are runs of one character class. The last whitespace character before a word is split from any preceding
        whitespace, and is attached to the word if it is a space. No rule applies across ``hard_boundaries``.
        """
        char_classes = self._byte_kinds(data)
        split_mask = hard_boundaries.copy()
        split_mask[1:-1] |= char_classes[1:] != char_classes[:-1]

        last_whitespace = np.flatnonzero(
            (char_classes == BLANK) & split_mask[1:] & ~hard_boundaries[1:]
        )
        split_mask[last_whitespace + 1] = data[last_whitespace] != ord(" ")
        while (is_continuation_byte := data[last_whitespace] >> 6 == 0b10).any():
            last_whitespace -= is_continuation_byte
        split_mask[last_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & split_mask[:-1])
        for contraction in CONTRACTIONS:
            starts = apostrophes
            for offset, byte in enumerate(contraction[1:], 1):
                starts = starts[~hard_boundaries[starts + offset]]
                starts = starts[data[starts + offset] == byte]
            split_mask[starts + 1] = False
            split_mask[starts + len(contraction)] = True
        return split_mask

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = np.frombuffer(
            bytearray(data).translate(self._ascii_kinds), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 128)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code_point in np.unique(code_points[self._kinds[code_points] == UNKNOWN]):
            self._kinds[code_point] = self._kind_of(code_point)
        char_classes[non_ascii] = np.repeat(
            self._kinds[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return char_classes

    def _kind_of(self, code_point: int) -> int:
        """Classify a character by probing the pre-tokenizer, whose Unicode version may differ from Python's."""
        for char_class, sample in ((LETTER, "a"), (DIGIT, "1"), (MARK, "!")):
            if len(self._splitter.pre_tokenize_str(sample + chr(code_point))) == 1:
                return char_class
        return BLANK


def _validate_byte_level_tokenizer(tokenizer: Tokenizer) -> None:
    """Raise ``ValueError`` for tokenizer settings that prevent fragments from being encoded independently."""
    model = tokenizer.model
    splitter = tokenizer.pre_tokenizer
    if not (
        isinstance(model, models.BPE)
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
    ):
        raise ValueError("the tokenizer is not a byte-level BPE")
    adds_affixes = (
        model.continuing_subword_prefix
        or model.end_of_word_suffix
        or splitter.add_prefix_space
    )
    needs_context = any(
        t.lstrip or t.rstrip or t.single_word
        for t in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        tokenizer.normalizer is not None
        or adds_affixes
        or needs_context
        or model.dropout
        or model.ignore_merges
    ):
        raise ValueError("the tokenizer normalises, adds affixes or skips merges")
