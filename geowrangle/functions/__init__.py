"""Column expressions for the cleaning and parsing rules."""

from geowrangle.functions.cleaning import (
    PROBLEM_CHARS,
    ROUND_THE_CLOCK,
    has_problem_chars,
    normalize_opening_hours,
    normalize_phone,
    normalize_phone_literal,
    parse_decimal,
    parse_version_int,
    split_key,
    trim_space,
    version_number,
)
