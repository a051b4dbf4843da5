"""Document scoring with a causal self-attention model trained on the corpus itself.

:func:`materialize_subwords` tokenizes the corpus once, :func:`train_language_model` trains on any subset of the
result, and :func:`score_documents` scores any other subset.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64
from tokenizers import Tokenizer

from starmart.llm.arrays import to_binary_array, flatten
from starmart.llm.attention import AttentionModel, SoftmaxTree
from starmart.llm.bpe import ByteBpe
from starmart.llm.documents import text_hash, sanitized_text
from starmart.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    map_texts,
    sum_partitions,
    slice_batches,
)
from starmart.llm.vocabulary import TokenizerFile
from starmart.sources.scratch import materialize

# Documents are bucketed by hash. These are the first bucket of each training round, followed by the bucket count.
# Early rounds are smaller because replicas diverge fastest when they share only a random initialization.
ROUND_LIMITS = (0, 1, 4, 16)


def materialize_subwords(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Materialize each row's ``doc_id``, ``text_hash`` and binary-packed byte-level BPE ``ids`` to shared storage."""
    tokenizer_file = TokenizerFile(docs.sparkSession, tokenizer_path)

    def encode_batch(texts: pa.Array) -> Columns:
        codec = tokenizer_file.parsed(ByteBpe)
        ids, offsets = codec.encode(texts)
        return [to_binary_array(ids.astype(_id_type(codec.size + 1)), offsets)]

    return materialize(
        map_texts(
            docs.select("doc_id", text_hash(), sanitized_text()),
            encode_batch,
            "ids binary",
        )
    )


def train_language_model(subwords: DataFrame, tokenizer_path: str) -> AttentionModel:
    """Train a model for one epoch over ``subwords``. Return a uniform model if there are no tokens.

    The softmax tree is built from token counts over all rows. In each round, every partition then trains a replica
    on its own rows, and the replicas are averaged, weighted by token count. Only models are sent over the network,
    and their size depends on the vocabulary. A task depends only on its rows and the round's initial state, so it is
    safe to retry.
    """
    n_tokens = max(Tokenizer.from_file(tokenizer_path).get_vocab().values()) + 2

    def count_tokens(batches: Batches) -> np.ndarray:
        counts = np.zeros(n_tokens)
        for batch, ids, _ in _decode_batches(batches, n_tokens):
            counts += np.bincount(ids, minlength=n_tokens)
            counts[-1] += len(batch)
        return counts

    model = AttentionModel(
        SoftmaxTree(sum_partitions(subwords.select("ids"), count_tokens, n_tokens))
    )
    bucket = pmod(xxhash64("doc_id", "text_hash"), ROUND_LIMITS[-1])
    for start, end in pairwise(ROUND_LIMITS):
        _train_round(
            model, subwords.filter(bucket.between(start, end - 1)).select("ids")
        )
    return model


def score_documents(subwords: DataFrame, model: AttentionModel) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and ``score``: the log10 probability of its tokens and the EOS token.

    Scores are finite and negative, even for unseen tokens. A null or empty text is scored on the EOS token alone.
    Texts of any length are scored without truncation, one batch of windows at a time.
    """
    broadcast_model = subwords.sparkSession.sparkContext.broadcast(
        (model.tree, model.state)
    )

    def score_partition(batches: Batches) -> Iterator[Columns]:
        local_model = AttentionModel(*broadcast_model.value)
        for batch, ids, offsets in _decode_batches(batches, local_model.tree.n_tokens):
            yield batch["doc_id"], batch["text_hash"], local_model.score(ids, offsets)

    return map_partitions(
        subwords.select("doc_id", "text_hash", "ids"),
        score_partition,
        "score double",
        ["doc_id", "text_hash"],
    )


def _train_round(model: AttentionModel, train_df: DataFrame) -> None:
    broadcast_model = train_df.sparkSession.sparkContext.broadcast(
        (model.tree, model.state)
    )

    def train_partition(batches: Batches) -> np.ndarray:
        tree, initial_state = broadcast_model.value
        local_model = AttentionModel(tree, initial_state.copy())
        token_count = np.float32(0)
        for batch, ids, offsets in _decode_batches(batches, tree.n_tokens):
            local_model.learn(ids, offsets)
            token_count += len(ids) + len(batch)
        return np.append((local_model.state - initial_state) * token_count, token_count)

    totals = sum_partitions(train_df, train_partition, len(model.state) + 1)
    broadcast_model.destroy()
    model.state += totals[:-1] / max(totals[-1], 1)


def _id_type(n_tokens: int) -> str:
    """Return the smallest dtype that fits the vocabulary's ids, since they are re-read in every round."""
    return np.min_scalar_type(n_tokens).newbyteorder("<").str


def _decode_batches(
    batches: Batches, n_tokens: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    return (
        (batch, *flatten(batch["ids"], _id_type(n_tokens)))
        for batch in slice_batches(batches, column="ids")
    )
