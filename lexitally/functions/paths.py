"""Column expressions for file and directory names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    lit,
    regexp_replace,
    replace,
    sha2,
    substring_index,
    url_decode,
    when,
)

from lexitally.functions.text import unicode_lower

HIDDEN_PREFIXES = ("_", ".")


def decode_uri(uri: Column) -> Column:
    """Decode a percent-encoded URI from Spark's file metadata, treating ``+`` as a literal."""
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    # Skip decoding where possible: this runs for every line, and most paths contain no escapes.
    return when(uri.contains("%"), decoded).otherwise(uri)


def base_name(path: Column | str) -> Column:
    """Return the part of a path after its last slash."""
    return substring_index(path, "/", -1)


def is_hidden(name: Column) -> Column:
    """Check whether a base name denotes a marker file or an incomplete upload, which jobs skip."""
    return left(name, lit(1)).isin(*HIDDEN_PREFIXES)


def folder_name(label: Column) -> Column:
    """Return the label if it is a safe directory name, otherwise a sanitized prefix plus a hash.

    Labels are user input, so they may be empty, be too long, contain slashes or differ only in
    case.
    """
    prefix = left(regexp_replace(unicode_lower(label), "[^a-z0-9]+", "_"), lit(32))
    hashed_name = concat(prefix, lit("~"), left(sha2(label, 256), lit(24)))
    return when(label.rlike(r"\A[a-z0-9_-]{1,64}\z"), label).otherwise(hashed_name)
