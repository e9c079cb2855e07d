"""Distributed, order-independent computation of a file's CRC-32 from per-chunk checksums.

A CRC is a polynomial remainder over GF(2). Appending n bytes multiplies it by x^(8n), so the file
checksum is the XOR of the chunk checksums, each shifted by the number of bytes after that chunk.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, bit_xor, crc32

# The gzip CRC-32 polynomial and x^8, both bit-reflected (lowest power in the most significant bit).
_POLYNOMIAL = 0xEDB88320
_BYTE_SHIFT_FACTOR = 0x00800000


def combine_crc32(content: Column, bytes_after: Column) -> Column:
    """Aggregate chunks into the CRC-32 of their concatenation, given how many bytes follow each."""

    @arrow_udf("long")
    def shift_checksums(checksums: pa.Array, shift_bytes: pa.Array) -> pa.Array:
        values = checksums.to_numpy()
        remaining = shift_bytes.to_numpy()
        factor = _BYTE_SHIFT_FACTOR
        while remaining.any():
            values = np.where(remaining & 1, _gf2_multiply(values, factor), values)
            remaining = remaining >> 1
            factor = _gf2_multiply(factor, factor)
        return pa.array(values)

    return bit_xor(shift_checksums(crc32(content), bytes_after))


def _gf2_multiply[T: (int, np.ndarray)](values: T, factor: int) -> T:
    product = 0
    for bit in reversed(range(32)):
        product ^= (values >> bit & 1) * factor
        factor = factor >> 1 ^ (factor & 1) * _POLYNOMIAL
    return product
