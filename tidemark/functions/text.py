"""Column expressions that turn landed CSV text into typed values.

Every function here returns a ``Column`` built from Spark built-ins, so the
parsing runs inside whole-stage code generation on the executors. None of
them raises on bad input: a value that does not parse becomes null, which is
what the cleaning rules count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "missing value" in a landed CSV field. They are compared
# against the whole raw text, without trimming (the default NA set of pandas'
# CSV reader, which the export files were written for).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# E-mail addresses kept by client cleaning (matched after trim + lower-case).
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"

# Unicode white space (the White_Space property): tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, en quad through hair
# space, line separator, paragraph separator, narrow no-break space, medium mathematical
# space, ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")
# A whole number written in decimal: digits, optionally a point and zeros (12, 12., 12.00).
_WHOLE_NUMBER = r"^[+-]?([0-9]+\.?0*|\.0+)\z"
# A decimal number with optional sign, fraction and exponent.
_DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# YYYY-MM-DD, optionally followed by a space or T and HH:MM:SS[.fraction].
_ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"
# Optional sign and ASCII digits only, as in a URL path id.
_PATH_INTEGER = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c, tokens=NULL_TOKENS) -> Column:
    """Null when the raw text is null or one of ``tokens`` (exact match)."""
    c = _col(c)
    return F.when(c.isNull() | c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def strip_text(c) -> Column:
    """Remove leading and trailing Unicode white space; case is kept."""
    c = _col(c)
    # Most text starts and ends with a visible ASCII character; looking for white space costs several times this check.
    bare = (c >= "!") & (c < "\x7f") & F.substring(c, -1, 1).between("!", "~")
    return F.when(bare, c).otherwise(F.trim(c, F.lit(WHITE_SPACE)))


def clean_text(c, tokens=NULL_TOKENS) -> Column:
    """Null tokens to null, then strip."""
    return strip_text(null_if_token(c, tokens))


def normalize_email(c) -> Column:
    """Strip and lower-case an address before validation and de-duplication."""
    return F.lower(strip_text(_col(c)))


def is_valid_email(c) -> Column:
    """True when a normalized address matches :data:`EMAIL_PATTERN`."""
    return F.coalesce(_col(c).rlike(EMAIL_PATTERN), F.lit(False))


def id_from_text(t) -> Column:
    """Trimmed text to bigint when it is a whole decimal number (``12.0`` is 12).

    The integer part is cast directly (no decimal arithmetic); values beyond
    64 bits are null.
    """
    t = _col(t)
    whole = F.substring_index(t, ".", 1)
    digits = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    return F.when(t.rlike(_WHOLE_NUMBER), digits.try_cast("bigint"))


def timestamp_from_text(t) -> Column:
    """Trimmed ISO date or date-time text to ``timestamp_ntz``; null when invalid."""
    t = _col(t)
    return F.when(t.rlike(_ISO_DATE_TIME), t.try_cast("timestamp_ntz"))


def amount_from_text(t) -> Column:
    """Trimmed decimal number text (sign, fraction, exponent allowed) to double."""
    t = _col(t)
    return F.when(t.rlike(_DECIMAL_NUMBER), t.try_cast("double"))


def parse_id(c, tokens=NULL_TOKENS) -> Column:
    """Landed id text to bigint: trimmed, whole decimal (``12.0`` is 12).

    Anything else (words, fractions, exponents, values beyond 64 bits, null
    tokens) is null.
    """
    return id_from_text(clean_text(c, tokens))


def parse_timestamp(c, tokens=NULL_TOKENS) -> Column:
    """ISO date or date-time text to ``timestamp_ntz``; null when invalid.

    Accepts ``YYYY-MM-DD`` for a real calendar day, optionally followed by a
    space or ``T`` and ``HH:MM:SS`` with an optional fraction. A date alone is
    midnight.
    """
    return timestamp_from_text(clean_text(c, tokens))


def parse_amount(c, tokens=NULL_TOKENS) -> Column:
    """Decimal number text (sign, fraction, exponent allowed) to double."""
    return amount_from_text(clean_text(c, tokens))


def parse_path_integer(c) -> Column:
    """Integer from URL path text: optional sign and digits, nothing else."""
    c = _col(c)
    return F.when(c.rlike(_PATH_INTEGER), c.try_cast("decimal(38,0)")).try_cast("bigint")


def month_key(c) -> Column:
    """Timestamp to its calendar month as ``YYYY-MM`` text."""
    return F.date_format(_col(c), "yyyy-MM")


def format_timestamp(c, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Date text in another form; text that is no valid date stays as it is."""
    c = _col(c)
    return F.coalesce(F.date_format(timestamp_from_text(strip_text(c)), fmt), c)
