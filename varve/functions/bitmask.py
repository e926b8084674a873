"""Encode one month of daily activity as a 32-bit mask.

Day ``d`` of the month sets bit ``32 - d``, so day 1 is the most significant bit and the least
significant bit is always 0. Masks are stored as ``bigint``, so they are never negative.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK_BITS = 32

# Six weeks starting on a Monday, one bit per day, with Saturdays and Sundays set.
_WEEKEND_BIT_PATTERN = "0000011" * 6


def _shift_left(value: int, num_bits: Column) -> Column:
    return F.call_function("shiftleft", F.lit(value).cast("bigint"), num_bits)


def day_bit(day: Column) -> Column:
    """Return a monthly mask with only the bit for ``day`` set."""
    return _shift_left(1, MASK_BITS - F.dayofmonth(day))


def pack_month(dates: Column, month: Column) -> Column:
    """Encode the ``dates`` in the month starting on ``month`` as a mask, or 0 if there are none."""
    dates_in_month = F.filter(dates, lambda day: day.between(month, F.last_day(month)))
    return F.aggregate(
        dates_in_month,
        F.lit(0).cast("bigint"),
        lambda mask, day: mask.bitwiseOR(day_bit(day)),
    )


def unpack_month(mask: Column, month: Column) -> Column:
    """Decode ``mask`` into an ascending array of dates in the month starting on ``month``."""
    days = F.sequence(month, F.last_day(month))
    return F.filter(days, lambda _, index: F.bit_get(mask, MASK_BITS - 1 - index) == 1)


def to_bit_string(mask: Column) -> Column:
    """Format the low 32 bits as a zero-padded, 32-character binary string."""
    return F.lpad(F.bin(mask.bitwiseAND(2**MASK_BITS - 1)), MASK_BITS, "0")


def longest_streak(mask: Column) -> Column:
    """Return the length of the longest streak of consecutive active days."""
    return F.length(F.array_max(F.split(F.bin(mask), "0")))


def weekend_mask(month: Column) -> Column:
    """Return a mask selecting the Saturdays and Sundays of the month starting on ``month``."""
    shift_bits = len(_WEEKEND_BIT_PATTERN) - MASK_BITS - F.weekday(month)
    return F.call_function(
        "shiftright", F.lit(int(_WEEKEND_BIT_PATTERN, 2)), shift_bits
    )


def last_days_mask(month: Column, num_days: int) -> Column:
    """Return a mask selecting the last ``num_days`` days of the month starting on ``month``."""
    return _shift_left(2**num_days - 1, MASK_BITS - F.dayofmonth(F.last_day(month)))
