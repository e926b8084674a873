"""Pack documents into full token sequences with balanced training cost.

With attention masked to each document, a piece of ``n`` tokens costs ``n + attention_weight *
n**2``, so a sequence of a few long documents takes longer than one of many short ones and becomes a
straggler that stalls the other devices. Pieces are therefore assigned longest first, each to the
lowest-cost sequence with enough remaining capacity.

Documents are hash-partitioned into pools of bounded size, and each pool uses the minimum number of
sequences. A piece that fits in none of them is split, so total padding per pool is less than one
sequence.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.llm.tasks import (
    Batches,
    Columns,
    select_keyed_texts,
    map_batches,
    iter_text_slices,
)
from varve.llm.tokens import Encoder, Vocabulary

PIECES_SCHEMA = """
    doc_id long, copy int, start long, length long, doc_tokens long,
    sequence_id long, offset long, token_ids binary
"""
OUTPUT_ID_TYPE = np.dtype("<u4")
# Partitions are sized to hold one pool, assuming at least this many bytes per token.
BYTES_PER_TOKEN = 2
TOKENIZE_BATCH_BYTES = 1 << 21
TOKENS_PER_TOKENIZING_TASK = 1 << 27


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 4096,
    attention_weight: float = 1 / (12 * 2048),
    pool_sequences: int = 1024,
) -> DataFrame:
    """Tokenize the ``text`` of ``docs`` and pack it into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``length`` tokens of ``doc_id``, beginning at ``start``, placed at
    ``offset`` in ``sequence_id``. ``token_ids`` holds them as little-endian 32-bit integers, and
    ``doc_tokens`` is the document's total token count. Offsets are contiguous; sequence ids are
    not. The result is deterministic. The default ``attention_weight`` corresponds to a causal
    transformer with hidden size 2048.

    A null or empty text encodes to just the end-of-document token. Every row is packed, including
    those with a null id, and ``copy`` numbers duplicate rows from 0. Other columns are dropped, and
    empty input produces empty output.
    """
    texts = select_keyed_texts(docs)
    id_type = vocabulary.id_type()
    pool_tokens = pool_sequences * capacity
    estimated_tokens = (
        texts.agg(F.sum(F.length("text") / BYTES_PER_TOKEN + 1)).first()[0] or 1
    )
    # Larger tokenization tasks get a higher hit rate on previously encoded words.
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    chunks = map_batches(
        texts.coalesce(
            max(parallelism, ceil(estimated_tokens / TOKENS_PER_TOKENIZING_TASK))
        ),
        partial(_tokenize, vocabulary=vocabulary, id_type=id_type, capacity=capacity),
        "doc_id long, variant long, start long, doc_tokens long, ids binary",
    )
    chunk_keys = ["draw", "doc_id", "variant", "start"]
    shuffled = (
        chunks.withColumn("draw", F.xxhash64("doc_id", "variant", "start"))
        .repartition(ceil(estimated_tokens / pool_tokens), "draw")
        .withColumn(
            "copy",
            F.row_number().over(Window.partitionBy(*chunk_keys).orderBy("start")) - 1,
        )
        .sortWithinPartitions(*chunk_keys)
    )
    pack = partial(
        _pack_partition,
        id_type=id_type,
        capacity=capacity,
        attention_weight=attention_weight,
        pool_tokens=pool_tokens,
    )
    return map_batches(shuffled, pack, PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with its padded ``token_ids`` and piece ``lengths``."""
    padding = F.lit(np.array(pad_id, OUTPUT_ID_TYPE).tobytes())
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(token_ids, capacity * OUTPUT_ID_TYPE.itemsize, padding).alias(
                "token_ids"
            ),
            F.col("pieces.length").alias("lengths"),
        )
    )


def bin_pack_chunks(
    lengths: np.ndarray, capacity: int, attention_weight: float
) -> np.ndarray:
    """Bin-pack chunks into the minimum number of sequences.

    Returns one ``(chunk index, start, length, sequence index, offset)`` row per piece.
    """
    num_sequences = ceil(lengths.sum() / capacity)
    costs = np.zeros(num_sequences)
    free_capacity = np.full(num_sequences, capacity)
    pieces = []
    for chunk_idx in np.argsort(-lengths, kind="stable").tolist():
        start, remaining = 0, int(lengths[chunk_idx])
        while remaining:
            sequence_idx = np.where(free_capacity >= remaining, costs, np.inf).argmin()
            if free_capacity[sequence_idx] < remaining:
                sequence_idx = free_capacity.argmax()
            available = int(free_capacity[sequence_idx])
            length = min(remaining, available)
            pieces.append(
                (chunk_idx, start, length, sequence_idx, capacity - available)
            )
            free_capacity[sequence_idx] -= length
            costs[sequence_idx] += length + attention_weight * length**2
            start = start + length
            remaining = remaining - length
    return np.array(pieces)


def _tokenize(
    batches: Batches, vocabulary: Vocabulary, id_type: np.dtype, capacity: int
) -> Iterator[Columns]:
    """Tokenize each document and yield its ids in chunks of at most ``capacity`` tokens."""
    encoder = Encoder(vocabulary, id_type)
    itemsize = id_type.itemsize
    for batch, texts in iter_text_slices(batches, TOKENIZE_BATCH_BYTES):
        chunks = [
            (
                row_idx,
                pos // itemsize,
                len(ids) // itemsize,
                ids[pos : pos + capacity * itemsize],
            )
            for row_idx, ids in enumerate(encoder.encode(texts))
            for pos in range(0, len(ids), capacity * itemsize)
        ]
        row_indices, starts, token_counts, ids = zip(*chunks)
        keys = {
            name: batch[name].take(np.array(row_indices))
            for name in ("doc_id", "variant")
        }
        yield {**keys, "start": starts, "doc_tokens": token_counts, "ids": ids}


def _pack_partition(
    batches: Batches,
    id_type: np.dtype,
    capacity: int,
    attention_weight: float,
    pool_tokens: int,
) -> Iterator[Columns]:
    base_sequence_id = TaskContext.get().partitionId() << 32
    for pool in _iter_chunk_pools(batches, pool_tokens * id_type.itemsize):
        ids = [np.frombuffer(chunk, id_type) for chunk in pool["ids"].to_pylist()]
        pieces = bin_pack_chunks(
            np.array([len(chunk) for chunk in ids]), capacity, attention_weight
        )
        chunk_indices, starts, lengths, sequence_indices, offsets = pieces.T
        yield {
            **{
                name: pool[name].take(chunk_indices)
                for name in ("doc_id", "copy", "doc_tokens")
            },
            "start": pool["start"].to_numpy()[chunk_indices] + starts,
            "length": lengths,
            "sequence_id": base_sequence_id + sequence_indices,
            "offset": offsets,
            "token_ids": [
                ids[chunk_idx][start : start + length].astype(OUTPUT_ID_TYPE).tobytes()
                for chunk_idx, start, length in pieces[:, :3].tolist()
            ],
        }
        base_sequence_id += int(sequence_indices.max()) + 1


def _iter_chunk_pools(batches: Batches, pool_bytes: int) -> Iterator[pa.RecordBatch]:
    """Group consecutive chunks into pools, flushing each as soon as its ids reach ``pool_bytes``.

    Pool boundaries do not depend on how the input is batched.
    """
    buffer, remaining_bytes = [], pool_bytes
    for batch in batches:
        while len(batch):
            cum_bytes = np.cumsum(pc.binary_length(batch["ids"]).to_numpy())
            count = min(
                int(np.searchsorted(cum_bytes, remaining_bytes)) + 1, len(batch)
            )
            buffer.append(batch.slice(0, count))
            batch = batch.slice(count)
            remaining_bytes = remaining_bytes - cum_bytes[count - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], pool_bytes
    if buffer:
        yield pa.concat_batches(buffer)
