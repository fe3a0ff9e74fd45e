"""Text expressions: exact percentages and delimited-text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_text(part: Column, total: Column, scale: int = 2) -> Column:
    """``100 * part / total`` computed exactly, rounded half away from zero, as ``12.50%``.

    The last digit kept is found by whole-number arithmetic on decimals, so the
    quotient is rounded once.  A zero total raises an error, also without ANSI
    mode.
    """
    p = part.cast("decimal(19,0)")
    t = total.cast("decimal(19,0)")
    twice = (t * F.lit(2)).cast("decimal(20,0)")
    shifted = (p * F.lit(2 * 100 * 10**scale).cast("decimal(12,0)") + t).cast("decimal(31,0)")
    units = ((shifted - shifted % twice) / twice).cast("decimal(20,0)")
    share = (units / F.lit(10**scale)).cast(f"decimal(25,{scale})").cast("string")
    return F.when(t == 0, F.raise_error(F.lit("share of an empty total"))).otherwise(F.concat(share, F.lit("%")))
