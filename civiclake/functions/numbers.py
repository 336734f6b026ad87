"""Exact integer division that avoids the floating-point conversion of `/`."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide and round toward negative infinity. The divisor must be positive."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide and round toward positive infinity. The divisor must be positive."""
    return -floor_div(-dividend, divisor)
