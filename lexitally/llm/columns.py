"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat_ws,
    conv,
    lit,
    sequence,
    sha2,
    split,
    substring,
    transform,
    when,
)

WHITE_SPACE = r"\x20\x09-\x0D"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, f"[{WHITE_SPACE}]+"), "")


def seeded_random_uint32(seed: int, index: int) -> Column:
    """Return the uint32 at ``index`` (0-7) in the SHA-256 digest of ``<seed>:<doc_id>``."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    return conv(substring(digest, 8 * index + 1, 8), 16, 10).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def index_array(length: Column) -> Column:
    """Return the array ``[0, ..., length - 1]``, or an empty array if ``length`` is not positive."""
    return when(length > 0, sequence(lit(0), length - 1)).otherwise(array())


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name
