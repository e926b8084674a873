"""Column expressions for filtering, joining on and encoding composite keys."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(columns: Iterable[str]) -> Column:
    """Test that all ``columns`` are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return F.expr(" and ".join(f"`{name}` is not null" for name in columns))


def null_safe_join_condition(left: str, right: str, columns: Iterable[str]) -> Column:
    """Build a null-safe equi-join condition between two DataFrame aliases."""
    return F.expr(
        " and ".join(f"`{left}`.`{name}` <=> `{right}`.`{name}`" for name in columns)
    )


def encode_composite_key(columns: Iterable[str]) -> Column:
    """Encode string ``columns`` as a single collision-free key, treating nulls as equal.

    Values are length-prefixed so that their contents cannot be mistaken for a delimiter.
    """
    prefixed_values = (
        F.concat(F.octet_length(name), F.lit(":"), name) for name in columns
    )
    return F.concat(*(F.coalesce(value, F.lit("-")) for value in prefixed_values))
