"""Column functions: moments, fixed-point text, tokenizers and hashed draws."""

from tessera.functions.draws import nonzero_uniform, uniform01
from tessera.functions.fixed_point import format_fixed, pattern_decimals, pattern_is_fixed
from tessera.functions.moment import (
    day_offset_timestamp,
    format_day_offset,
    format_moment,
    hhmm_to_ms,
    ms_of_day,
    parse_moment,
    yyyymmdd_to_date,
)
from tessera.functions.tokenize import ascii_words, delimiter_words

__all__ = [
    "ascii_words",
    "day_offset_timestamp",
    "delimiter_words",
    "format_day_offset",
    "format_fixed",
    "format_moment",
    "hhmm_to_ms",
    "ms_of_day",
    "nonzero_uniform",
    "parse_moment",
    "pattern_decimals",
    "pattern_is_fixed",
    "uniform01",
    "yyyymmdd_to_date",
]
