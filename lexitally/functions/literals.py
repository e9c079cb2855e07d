"""Literal expressions for query plans."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal sent to the JVM in one call; ``lit`` makes several per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def isin_literals(column: str, values: Iterable[int | str]) -> Column:
    """Build an ``isin`` predicate for integers or tokens, sending all values in one JVM call."""
    in_list = ", ".join(map(repr, values))
    return expr(f"{column} IN ({in_list})") if in_list else lit(False)
