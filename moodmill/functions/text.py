"""Text cleaning and tokenisation using Spark built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 Unicode characters treated as whitespace. Spark's trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Matches well-formed multi-byte UTF-8 sequences (RFC 3629), with one character per byte.
_UTF8_SEQUENCE = "|".join(
    [
        r"[\xC2-\xDF][\x80-\xBF]",
        r"\xE0[\xA0-\xBF][\x80-\xBF]",
        r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
        r"\xED[\x80-\x9F][\x80-\xBF]",
        r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
        r"[\xF1-\xF3][\x80-\xBF]{3}",
        r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
    ]
)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_missing(value: Column) -> Column:
    """Check whether a string is null or empty. Whitespace-only strings do not count as missing."""
    return value.isNull() | (value == "")


def decode_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid bytes and preserving any U+FFFD in the input."""
    as_latin1 = F.decode(raw.cast("binary"), "ISO-8859-1")
    well_formed = F.regexp_replace(as_latin1, rf"({_UTF8_SEQUENCE})|[\x80-\xFF]", "$1")
    repaired = F.encode(well_formed, "ISO-8859-1").cast("string")
    return F.coalesce(F.try_validate_utf8(raw.cast("string")), repaired)


def tokens(text: Column) -> Column:
    """Extract lowercase tokens of two or more letters, numbers or underscores, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def token_hash(token: Column) -> Column:
    """Return the first four bytes of a token's MD5 as an unsigned integer for bucket assignment."""
    return F.conv(F.substring(F.md5(token), 1, 8), 16, 10).cast("bigint")
