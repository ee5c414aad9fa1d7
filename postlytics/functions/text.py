"""Tokenization, normalization, and mention and hashtag extraction for post text."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrow_udf,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha2,
    transform,
    unhex,
    when,
)


def _extract_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(lower(text), lit(pattern), group)


def tokens(text: Column | str) -> Column:
    """Split text into lowercase tokens on ASCII whitespace, preserving order and attached punctuation."""
    return _extract_matches(text, r"\S+")


def distinct_tokens(text: Column | str) -> Column:
    """Return :func:`tokens` with duplicates removed."""
    return array_distinct(tokens(text))


def alphabetic_tokens(text: Column | str) -> Column:
    """Return the :func:`tokens` that contain only letters, which excludes hashtags, mentions, URLs and numbers."""
    return _extract_matches(text, r"(?:^|\s)(\p{L}++)(?!\S)", 1)


def alphanumeric_words(text: Column | str) -> Column:
    """Extract lowercased sequences of letters, combining marks and numbers, so ``mal,`` becomes ``mal``."""
    return _extract_matches(text, r"[\p{L}\p{M}\p{N}]+")


def content_words(text: Column | str) -> Column:
    """Extract lowercased words of three or more letters, ignoring hashtags, mentions and URLs."""
    return _extract_matches(
        regexp_replace(text, r"(?:[#@]|https?://)\S*", " "), r"[\p{L}\p{M}]{3,}"
    )


def extract_terms(text: Column | str) -> Column:
    """Extract model input terms: emoji, emoticons, and lowercased words, hashtags and mentions without punctuation."""
    return _extract_matches(text, r"[#@]?[\p{L}\p{M}\p{N}_]+|\p{So}|[:;]-?[()]")


def strip_hashtags(text: Column | str) -> Column:
    """Remove tokens that contain a ``#`` from the text."""
    return regexp_replace(text, r"(?:^|\s)[^\s#]*+#\S*", "")


def extract_mentions(text: Column | str) -> Column:
    """Extract the distinct lowercased usernames that follow an ``@``."""
    return array_distinct(transform(regexp_extract_all(text, lit(r"@(\w+)"), 1), lower))


def extract_hashtags(text: Column | str) -> Column:
    """Extract the distinct lowercased hashtags, including the ``#`` prefix."""
    return array_distinct(_extract_matches(text, r"#[\p{L}\p{M}\p{N}_]+"))


def distinct_tags(hashtags: Column | str = "hashtags") -> Column:
    """Deduplicate an archived post's hashtag array and drop null and empty elements."""
    return array_except(hashtags, array(lit(None), lit("")))


def is_integer(text: Column) -> Column:
    """Check whether ``text`` is digits with an optional sign and surrounding spaces. This is stricter than a cast."""
    return text.rlike(r"\A *[+-]?\d+ *\z")


def fingerprint(value: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest, so values can be compared without shuffling or storing them in full."""
    return unhex(sha2(value, 256))


def strip_accents(text: Column | str) -> Column:
    """Lowercase, decompose (NFD) and drop all combining marks, so ``Daño`` becomes ``dano``.

    Spark has no built-in Unicode normalization, so that step uses an Arrow UDF. ASCII strings are already
    decomposed and never leave the JVM.
    """

    @arrow_udf("string")
    def decompose(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFD")

    lowercased = lower(text)
    decomposed = decompose(when(octet_length(text) > length(text), lowercased))
    return coalesce(regexp_replace(decomposed, r"\p{M}+", ""), lowercased)
