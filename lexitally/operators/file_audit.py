"""An audit of raw files that reports corrupt or malformed input without failing."""

import gzip
import io
import string
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    is_valid_utf8,
    length,
    lit,
    posexplode_outer,
    regexp_count,
    when,
)

from lexitally.functions.paths import base_name, is_hidden
from lexitally.functions.text import tokens
from lexitally.vocabulary import Vocabulary

PIECE_CHARACTERS = 1 << 18
_CHUNKS_PER_BATCH = 128

# Every character whose lowercase form ends in a token character.
_TOKEN_CHARACTERS = string.ascii_letters + string.digits + "\N{KELVIN SIGN}"
_CHUNK_SCHEMA = pa.schema(
    {"path": pa.string(), "stored_bytes": pa.int64(), "piece": pa.binary()}
)


def audit_files(files: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each file's ``status``, size, encoding validity, line count and hit count.

    The status is the first match among ``damaged`` (corrupt gzip data, which leaves the content
    metrics null), ``hidden``, ``empty``, ``no_hits`` and ``counted``. Spark has no gzip function,
    so files are decompressed in Python, in chunks that bound memory use at any compression ratio.
    """
    max_word_length = vocabulary.table.agg(F.max(length("word"))).first()[0] or 0
    chunks = files.select("path", "content").mapInArrow(
        partial(_split_into_chunks, max_word_length),
        "path string, stored_bytes bigint, piece binary",
    )
    text = col("piece").cast("string")
    chunk_stats = chunks.select(
        "path",
        "stored_bytes",
        is_valid_utf8(text).alias("valid"),
        regexp_count(text, lit("\n")).alias("endings"),
        tokens(text).alias("words"),
    )
    words = chunk_stats.select(
        "*", posexplode_outer("words").alias("pos", "word")
    ).drop("words")
    is_first_in_chunk = coalesce("pos", lit(0)) == 0
    file_stats = (
        vocabulary.mark(words)
        .groupBy("path", "stored_bytes")
        .agg(
            bool_or(col("valid").isNull()).alias("damaged"),
            bool_and("valid").alias("valid_utf8"),
            F.sum(when(is_first_in_chunk, col("endings"))).alias("lines"),
            count_if("is_hit").alias("hits"),
        )
    )
    status = (
        when(col("damaged"), "damaged")
        .when(is_hidden(base_name("path")), "hidden")
        .when(col("lines") == 0, "empty")
        .when(col("hits") == 0, "no_hits")
        .otherwise("counted")
    )
    metrics = (
        when(~col("damaged"), col(name)).alias(name)
        for name in ("valid_utf8", "lines", "hits")
    )
    return file_stats.select("path", status.alias("status"), "stored_bytes", *metrics)


def _split_into_chunks(
    longest: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        {"path": file["path"], "stored_bytes": len(file["content"]), "piece": chunk}
        for batch in batches
        for file in batch.to_pylist()
        for chunk in _read_file_chunks(file["path"], file["content"], longest)
    )
    for batch_rows in batched(rows, _CHUNKS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(batch_rows), _CHUNK_SCHEMA)


def _read_file_chunks(
    path: str, content: bytes, longest: int
) -> Iterator[bytes | None]:
    """Yield a file's decompressed content in chunks, and None if the file is corrupt."""
    is_gzip = path.endswith(".gz")
    if is_gzip and not content:
        yield None
    stream = gzip.open(io.BytesIO(content)) if is_gzip else io.BytesIO(content)
    try:
        for chunk in _split_at_token_boundaries(
            io.TextIOWrapper(stream, "utf-8", "surrogateescape"), longest
        ):
            yield chunk.encode("utf-8", "surrogateescape")
    except (gzip.BadGzipFile, EOFError, zlib.error):
        yield None


def _split_at_token_boundaries(reader: io.TextIOBase, longest: int) -> Iterator[str]:
    """Yield text in chunks split at token boundaries, with every line ending in one line feed."""
    partial_token, ends_with_newline = "", True
    while block := reader.read(PIECE_CHARACTERS):
        ends_with_newline = block.endswith("\n")
        if complete_prefix := block.rstrip(_TOKEN_CHARACTERS):
            yield partial_token + complete_prefix
            partial_token = block[len(complete_prefix) :]
        else:
            # Truncation is safe: a token longer than the longest vocabulary word can never match.
            partial_token = (partial_token + block)[-longest - 1 :]
    yield "" if ends_with_newline else f"{partial_token}\n"
