"""String expressions that reproduce the service's JavaScript string semantics in Spark.

The service validated payloads with JavaScript strings: ``trim()`` removes a wider set
of white space than Spark's ``trim``, lengths count UTF-16 code units rather than code
points, and ``$`` in a pattern means the end of input (Java's ``$`` also matches before
a final line break, so patterns here end with ``\\z``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by JavaScript's String.prototype.trim(): U+0009-000D, U+0020,
# U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000, U+FEFF.
JS_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)

# The account email rule, in Java regex syntax, anchored at the very end of input.
EMAIL_PATTERN = (
    r"^(?!\.)(?!.*\.\.)[A-Za-z0-9_'+\-.]*[A-Za-z0-9_+-]@([A-Za-z0-9][A-Za-z0-9\-]*\.)+[A-Za-z]{2,}\z"
)

# The password strength rule: 8 or more of ASCII letters, digits and @$!%*?&, with at
# least one lower-case letter, upper-case letter, digit and symbol.
PASSWORD_PATTERN = r"^(?=.*[a-z])(?=.*[A-Z])(?=.*\d)(?=.*[@$!%*?&])[A-Za-z\d@$!%*?&]{8,}\z"


def js_trim(col: Column) -> Column:
    """``String.prototype.trim()``: strip JavaScript white space from both ends."""
    return F.btrim(col, F.lit(JS_WHITESPACE))


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units, as JavaScript's ``length`` counts it."""
    return (F.octet_length(F.encode(col, "UTF-16BE")) / 2).cast("int")


def code_point_length(col: Column) -> Column:
    """Length in Unicode code points, as the database's varchar limit counts it."""
    return F.char_length(col)


def is_valid_email(col: Column) -> Column:
    """True when the text matches the account email rule."""
    return col.rlike(EMAIL_PATTERN)


def is_strong_password(col: Column) -> Column:
    """True when the text meets the password strength rule."""
    return col.rlike(PASSWORD_PATTERN)
