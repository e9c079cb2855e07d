"""Read and write token ids as compressed, checksummed files in document order.

The files are Parquet, so they work on any storage and are committed like any Spark output. Each row
is a *frame*, a sequence of whole documents whose ids are split into blocks for the range coder:

* ``shard``: the ``doc_id`` range partition that the frame belongs to, one per file,
* ``first``: the frame's token offset within the shard,
* ``doc_ids`` and ``lengths``: its documents and their token counts,
* ``blocks``: the token ids, in the block format of :mod:`lexitally.llm.range_coder`.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, spark_partition_id, xxhash64

from lexitally.functions.literals import array_literal
from lexitally.llm.arrays import binary_array, lengths_to_offsets, text_chunk_slices
from lexitally.llm.columns import text_or_empty
from lexitally.llm.range_coder import (
    MAX_BLOCK_IDS,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from lexitally.llm.tokenizing import PORTION_BYTES, TokenizerFile

_FRAME_SCHEMA = "shard int, first long, doc_ids array<long>, lengths array<long>, blocks array<binary>"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = MAX_BLOCK_IDS,
) -> None:
    """Write each document's token ids, then ``end_id``, to a new directory, sorted by ``doc_id``.

    A null or empty text produces only ``end_id``, and a long text spans multiple blocks. Null
    ``doc_id`` values sort first. Rows with the same ``doc_id`` are all written, ordered by a hash
    of their text.

    Args:
        block_ids: The maximum number of ids per block. Larger blocks compress better and are
            faster to encode and decode.
    """
    file = TokenizerFile(documents.sparkSession, tokenizer_file)

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.array([TaskContext.get().partitionId()], pa.int32())
        n_written = 0
        for batch in batches:
            vocab_size = max(file.encoder().id_limit, end_id + 1)
            for chunk in text_chunk_slices(batch["text"], PORTION_BYTES):
                ids, offsets = file.encoder().encode(batch["text"][chunk], end_id)
                doc_ids = batch["doc_id"][chunk]
                blocks = np.split(ids, range(block_ids, len(ids), block_ids))
                yield pa.record_batch(
                    {
                        "shard": shard,
                        "first": [n_written],
                        "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                        "lengths": [np.diff(offsets)],
                        "blocks": [
                            [encode_block(block, vocab_size) for block in blocks]
                        ],
                    }
                )
                n_written += len(ids)

    df = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    # The last sort key limits skew by letting heavily duplicated rows span several files.
    with_origin = df.withColumn("origin", spark_partition_id())
    ordered = with_origin.orderBy("doc_id", xxhash64("text"), "origin")
    ordered.mapInArrow(encode_frames, _FRAME_SCHEMA).write.parquet(
        path, compression="none"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A corrupt block fails the job that reads
    it. Only one total per file is shuffled.
    """
    frames = spark.read.schema(_FRAME_SCHEMA).parquet(path)
    n_ids = aggregate(
        "lengths", lit(0).cast("long"), lambda total, length: total + length
    )
    totals = dict(frames.groupBy("shard").agg(F.sum(n_ids)).collect())
    shard_offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    global_offset = col("first") + array_literal(shard_offsets, "bigint")[col("shard")]
    return frames.withColumn("first", global_offset).mapInArrow(
        _decode_frames, _DOCUMENT_SCHEMA
    )


def _decode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    frames = (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
    for frame in frames:
        ids = np.concatenate(list(map(decode_block, frame["blocks"])))
        offsets = lengths_to_offsets(frame["lengths"])
        if offsets[-1] != len(ids):
            raise CorruptBlockError(
                "A frame's blocks do not match the lengths of its documents"
            )
        yield pa.record_batch(
            {
                "doc_id": pa.array(frame["doc_ids"], pa.int64()),
                "start": frame["first"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": binary_array(ids, offsets),
            }
        )
