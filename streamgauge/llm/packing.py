"""Pack tokenized documents into training sequences by concatenating and chunking.

The first pass materializes each document with its token offset within its partition. Prefix sums
over the partition totals convert these to global offsets, and the second pass splits the token
stream into fixed-length sequences. Tokens are only shuffled if the segments are later assembled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
)

from streamgauge.functions.numbers import floor_div
from streamgauge.llm.arrays import lengths_to_offsets
from streamgauge.llm.bpe import TOKEN_DTYPE, BytePairCodec
from streamgauge.llm.corpus import sanitized_text
from streamgauge.llm.tasks import settle, ship_library, text_slices

_TOKEN_OFFSETS_SCHEMA = "doc_id long, doc_tokens long, before long, token_ids binary"


def pack_documents(
    docs: DataFrame, codec: BytePairCodec, length: int, end_id: int
) -> DataFrame:
    """Pack documents into sequences of ``length`` tokens, returning one row per document segment.

    Each document is tokenized and terminated with ``end_id``, giving ``doc_tokens`` tokens in total.
    A segment holds ``length`` ``token_ids`` beginning at ``start`` in the document, and is placed at
    ``offset`` in sequence ``sequence_id``. Sequences are numbered from 0, and all but the last are
    full. Documents are packed in input order.

    Null or empty text yields only the end token, and long text spans multiple sequences. Every row
    is packed, including those with null or duplicate ids. Other columns are dropped. Empty input
    produces no segments.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    ship_library(docs.sparkSession)
    encode = partial(
        _encode_with_offsets, docs.sparkSession.sparkContext.broadcast(codec), end_id
    )
    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    encoded = settle(
        texts.mapInArrow(encode, _TOKEN_OFFSETS_SCHEMA).withColumn(
            "part", spark_partition_id()
        )
    )

    # The unpartitioned window sees only one row per partition, regardless of the document count.
    partition_totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    preceding_tokens = F.sum("tokens").over(Window.orderBy("part")) - col("tokens")
    partition_offsets = broadcast(
        partition_totals.select("part", preceding_tokens.alias("part_start"))
    )

    doc_start = col("part_start") + col("before")
    doc_end = doc_start + col("doc_tokens")
    sequence_ids = sequence(
        floor_div(doc_start, length), floor_div(doc_end - 1, length)
    )
    segments = encoded.join(partition_offsets, "part").withColumn(
        "sequence_id", explode(sequence_ids)
    )
    sequence_start = col("sequence_id") * length
    segment_start = greatest(doc_start, sequence_start)
    start = segment_start - doc_start
    size = least(doc_end, sequence_start + length) - segment_start
    byte_range = (start * TOKEN_DTYPE.itemsize + 1).cast("int"), (
        size * TOKEN_DTYPE.itemsize
    ).cast("int")
    return segments.select(
        "doc_id",
        start.alias("start"),
        size.alias("length"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        substring("token_ids", *byte_range).alias("token_ids"),
    )


def assemble_sequences(segments: DataFrame, length: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with ordered ``token_ids``, ``doc_ids`` and ``boundaries``.

    ``n_tokens`` is the token count before padding. Sequences are right-padded to ``length`` with
    ``pad_id``, unless that count is a power of two, which can be batched without padding. A sequence
    has at most ``length`` segments.
    """
    segment = struct("offset", "doc_id", "start", "length", "doc_tokens", "token_ids")
    sequences = (
        segments.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(segment)).alias("pieces"),
        )
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(length - col("n_tokens"))
    padding = array_repeat(
        lit(np.array(pad_id, TOKEN_DTYPE).tobytes()), pad_length.cast("int")
    )
    # array_join only accepts strings, and casting between binary and string preserves the bytes.
    token_chunks = concat("pieces.token_ids", padding).cast("array<string>")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        array_join(token_chunks, "").cast("binary").alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        transform("pieces", lambda x: x.dropFields("token_ids")).alias("boundaries"),
    )


def _encode_with_offsets(
    codec: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    end_token = np.array(end_id, TOKEN_DTYPE).tobytes()
    total_tokens = 0
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        token_ids = pc.binary_join_element_wise(
            codec.value.encode(docs["text"]), end_token, b""
        )
        token_counts = (
            pc.binary_length(token_ids).to_numpy().astype(np.int64)
            // TOKEN_DTYPE.itemsize
        )
        *offsets, total_tokens = total_tokens + lengths_to_offsets(token_counts)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "doc_tokens": token_counts,
                "before": offsets,
                "token_ids": token_ids,
            }
        )
