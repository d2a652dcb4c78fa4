"""Text helpers shared by the cleaning rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. Spark's plain trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches a regex. Anchoring with $ would allow a trailing newline."""
    return text.rlike(rf"^(?:{pattern})\z")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def percent_decode(text: Column) -> Column:
    """Decode the %XX escapes in a path. Unlike query string decoding, this preserves plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
