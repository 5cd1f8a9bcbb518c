"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    replace,
    sha2,
    shiftrightunsigned,
    size,
    split,
    substring,
    transform,
    unhex,
    xxhash64,
)

_OTHER_WHITE_SPACE = "\t\n\x0b\x0c\r"
_UNIFORM_HASH_BITS = 52


def text_or_empty(name: str = "text") -> Column:
    """Cast the column ``name`` to string, replacing null with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split on ASCII whitespace and drop empty tokens. A literal split is faster than a regex."""
    for character in _OTHER_WHITE_SPACE:
        text = replace(text, lit(character), lit(" "))
    return array_remove(split(text, " "), "")


def word_count(text: Column) -> Column:
    """Count the whitespace-separated words in ``text``."""
    return size(split_on_whitespace(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def deterministic_uniform(salt: str, *columns: Column | str) -> Column:
    """Hash the arguments to a pseudo-random number in [0, 1).

    Values are stable across task retries. Different salts give independent values.
    """
    return shiftrightunsigned(
        xxhash64(lit(salt), *columns), 64 - _UNIFORM_HASH_BITS
    ) / (1 << _UNIFORM_HASH_BITS)


def digest(value: Column) -> Column:
    """Return 128 bits of the SHA-256 of ``value`` cast to string, as a compact grouping key."""
    return unhex(substring(sha2(value.cast("string"), 256), 1, 32))
