"""Cleaning and tokenizing review text.

Patterns use Java regex syntax, where `\\w` is `[A-Za-z0-9_]` and `\\s` is ASCII whitespace.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"
PRODUCT_URL_PREFIX = "https://shop.example/dp/"

Tokenizer = Callable[[Column], Column]


def strip_short_words(text: Column) -> Column:
    """Remove runs of one or two ASCII word characters, preserving whitespace and all other text."""
    # Each match captures everything up to the next short word. This is faster than a lookbehind at
    # every character, and avoids \b, whose definition of a letter differs between Java versions.
    return F.regexp_replace(text, r"(\W*(?:\w\w\w+\W*)*+)\w*", "$1")


def trim_white_space(text: Column) -> Column:
    """Trim ASCII whitespace only; non-breaking spaces are preserved."""
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))


def white_space_tokens(text: Column) -> Column:
    """Split on whitespace into lowercase, non-empty tokens. Punctuation stays attached."""
    return F.array_remove(F.split(F.lower(text), r"\s"), "")


def compat_tokens(text: Column) -> Column:
    """Tokenize like MLlib's `Tokenizer`, keeping empty tokens except for trailing ones."""
    is_blank = text.rlike(r"\A\s++\z")
    tokens = F.split(F.rtrim(F.lower(text), F.lit(ASCII_WHITE_SPACE)), r"\s")
    return F.when(is_blank, F.array().cast("array<string>")).otherwise(tokens)


def unicode_tokens(text: Column) -> Column:
    """Extract lowercase tokens of three or more Unicode letters or digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]{3,}"), 0)


def product_url(asin: Column, prefix: str = PRODUCT_URL_PREFIX) -> Column:
    """Build the product page URL, or return null if `asin` is null."""
    return F.concat(F.lit(prefix), asin)
