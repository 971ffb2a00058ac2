"""Fixed-point text for doubles, rounding half up from the shortest decimal form.

``1400.15`` is stored as ``1400.149999…`` in binary; formatting the binary value
would give ``1400.1``. Candle and matrix files are written from the shortest
decimal that reads back as the same double, so ``1400.15`` becomes ``1400.2``.
The JVM renders that decimal (``cast(double as string)``), an exact decimal
type rounds it half up, and the text always carries a decimal point.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A printf-style fixed-point pattern such as "%.3f"; "%f" means six decimals.
FIXED_PATTERN = r"^%(\.([0-9]{1,2}))?f$"


def pattern_decimals(pattern: str) -> int:
    """Number of decimals of a fixed-point pattern; ``ValueError`` if not one."""
    m = re.match(FIXED_PATTERN, pattern or "")
    if not m:
        raise ValueError(f"not a fixed-point pattern: {pattern!r}")
    return int(m.group(2)) if m.group(2) is not None else 6


def pattern_is_fixed(pattern: Column) -> Column:
    """Column test: is ``pattern`` one fixed-point pattern such as ``%.3f``."""
    return F.coalesce(pattern.rlike(FIXED_PATTERN), F.lit(False))


def format_fixed(value: Column, decimals: int) -> Column:
    """Text of ``value`` with ``decimals`` places, half up from its shortest form.

    Null and NaN give null. Values too large for an exact 38-digit decimal have
    no fractional digits and are printed with ``format_string``.
    """
    shortest = value.cast("string")
    exact = shortest.try_cast("decimal(38,18)")
    rounded = F.round(exact, decimals).cast(f"decimal(38,{decimals})").cast("string")
    huge = F.format_string(f"%.{decimals}f", value)
    return F.when(F.isnan(value) | value.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(rounded, huge)
    )


def format_like(value: Column, pattern: str) -> Column:
    """Text of ``value`` by a printf-style ``pattern``; fixed-point ones round as :func:`format_fixed` does."""
    if re.match(FIXED_PATTERN, pattern):
        return format_fixed(value, pattern_decimals(pattern))
    return F.format_string(pattern, value)
