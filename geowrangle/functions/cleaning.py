"""Cleaning rules as native Column expressions.

All rules stay inside Spark's code generation: regular expressions, substring
and conditional expressions only, no Python UDFs. Each function takes and
returns a ``Column`` so the rules compose into one projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that make a tag unusable as a relational column: the equals sign,
# plus, slash, ampersand, angle brackets, semicolon, both quotes, question mark,
# percent, hash, dollar, at sign, comma, full stop, tab, carriage return, line feed.
PROBLEM_CHARS = "=+/&<>;'\"?%#$@,.\t\r\n"
_PROBLEM_PATTERN = "[=+/&<>;'\"?%#$@,.\\t\\r\\n]"

# Opening-hours spellings that mean "always open"; both become 24/7.
ROUND_THE_CLOCK = ("0:00-24:00", "00:00-24:00")
ALWAYS_OPEN = "24/7"

# Country prefix written in front of every normalised phone number.
PHONE_PREFIX = "(+49) "
# Digit prefixes that introduce a national number: trunk 0, or the country code
# 49 written as 0049 or 49, optionally followed by the trunk 0.
_NATIONAL_NUMBER = r"^(?:00490|0049|490|49|0)([1-9][0-9]{3,})$"
# A phone value is one number when it holds only digits, spaces and + - / ( ).
_PHONE_CHARS = r"^[0-9 +\-/()]*[0-9][0-9 +\-/()]*\z"  # \z: a final line break does not belong to a number

_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
_DIGITS_ONLY = r"^[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def has_problem_chars(c: Column | str) -> Column:
    """True when the text contains any of ``PROBLEM_CHARS``."""
    return _col(c).rlike(_PROBLEM_PATTERN)


def parse_decimal(c: Column | str) -> Column:
    """Trimmed text as a double when it is a plain decimal, else null.

    Plain means an optional minus sign, digits, and optionally a point followed
    by digits; ``NaN``, exponents and comma decimals give null.
    """
    t = trim_space(c)
    return F.when(t.rlike(_PLAIN_DECIMAL), t.try_cast("double"))


def parse_version_int(c: Column | str) -> Column:
    """Trimmed version text as an int when it is all digits, else null."""
    t = trim_space(c)
    return F.when(t.rlike(_DIGITS_ONLY), t.try_cast("int"))


def version_number(c: Column | str) -> Column:
    """Version used to pick the current row of an element, as an orderable value: trimmed digits of any length, else 0.

    Without leading zeros, the longer number is larger, and of equally long ones
    the one that is later as text.
    """
    t = trim_space(c)
    digits = F.coalesce(F.when(t.rlike(_DIGITS_ONLY), F.regexp_replace(t, "^0+", "")), F.lit(""))
    return F.struct(F.length(digits), digits)


def split_key(k: Column | str) -> tuple[Column, Column]:
    """Split a tag key at its first colon into ``(type, key)``.

    ``addr:street:name`` gives ``addr`` and ``street:name``; a key without a
    colon has type ``regular``.
    """
    k = _col(k)
    pos = F.instr(k, ":")
    tag_type = F.when(pos > 0, F.substring_index(k, ":", 1)).otherwise(F.lit("regular"))
    key = F.when(pos > 0, k.substr(pos + 1, F.length(k))).otherwise(k)
    return tag_type, key


def normalize_opening_hours(v: Column | str) -> Column:
    """24/7 for the round-the-clock spellings, every other value unchanged."""
    v = _col(v)
    return F.when(v.isin(*ROUND_THE_CLOCK), F.lit(ALWAYS_OPEN)).otherwise(v)


def normalize_phone(v: Column | str) -> Column:
    """Rewrite a single national phone number as ``(+49) AAA REST``.

    The value must hold only digits, spaces and ``+ - / ( )``. Its digits must
    be a national prefix (0, 0049, 00490, 49, 490) followed by a digit 1-9 and
    at least three more digits. Anything else is returned unchanged, so the
    rule is idempotent.
    """
    v = _col(v)
    digits = F.regexp_replace(v, "[^0-9]", "")
    rest = F.regexp_extract(digits, _NATIONAL_NUMBER, 1)
    formatted = F.concat(F.lit(PHONE_PREFIX), rest.substr(1, 3), F.lit(" "), rest.substr(F.lit(4), F.length(rest)))
    return F.when(v.rlike(_PHONE_CHARS) & (rest != ""), formatted).otherwise(v)


def normalize_phone_literal(v: Column | str) -> Column:
    """The original digit-slicing phone rule, kept for parity with old tables.

    ``d`` is the concatenation of all ASCII digits. Empty ``d`` gives null. A
    leading 0 gives ``(+49) d[1:4] d[6:]`` (two digits are lost); otherwise
    ``(+49) d[2:5] d[5:]``. Slices past the end are empty.
    """
    d = F.regexp_replace(_col(v), "[^0-9]", "")
    n = F.length(d) + 1
    trunk = F.concat(F.lit(PHONE_PREFIX), d.substr(F.lit(2), F.lit(3)), F.lit(" "), d.substr(F.lit(7), n))
    other = F.concat(F.lit(PHONE_PREFIX), d.substr(F.lit(3), F.lit(3)), F.lit(" "), d.substr(F.lit(6), n))
    return F.when(d == "", F.lit(None).cast("string")).when(d.startswith("0"), trunk).otherwise(other)
