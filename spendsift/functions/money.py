"""Money parsing and aggregation, using exact decimals so sums never depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, translate, try_divide, when
from pyspark.sql.types import DecimalType

from spendsift.functions.columns import ColumnOrName, as_column
from spendsift.functions.text import WHITE_SPACE

MONEY = "decimal(18,4)"
MONEY_TOTAL = "decimal(38,4)"

# Dollar signs and commas may appear anywhere in a number and are ignored.
_IGNORED = "[$,]*+"
_DIGITS = "[0-9][0-9$,]*+"
_MANTISSA = rf"{_IGNORED}(?:{_DIGITS}(?:\.[0-9$,]*+)?|\.{_IGNORED}{_DIGITS})"
_ZEROS = "[0$,]*+"


def _exponent_pattern(sign_pattern: str, digit_quantifier: str) -> str:
    return rf"[eE]{_IGNORED}{sign_pattern}(?={_IGNORED}[0-9]){_ZEROS}(?:[0-9]{_IGNORED}){digit_quantifier}+"


def _cell_pattern(number_pattern: str) -> str:
    signed = rf"[\s$,]*+[+-]?{number_pattern}[\s$,]*+"
    parenthesized = rf"\s*+{_IGNORED}\({number_pattern}[\s$,]*+\){_IGNORED}\s*+"
    return rf"(?U)\A(?:{signed}|{parenthesized})\z"


_PLAIN_NUMBER_PATTERN = r"\A[+-]?[0-9]++\.?[0-9]*+\z"
# An extreme exponent would make the decimal cast expand to billions of digits. Such values either
# overflow or round to zero, so the patterns distinguish the two cases before casting.
_VALID_MONEY_PATTERN = _cell_pattern(
    f"{_MANTISSA}(?:{_exponent_pattern('[+-]?', '{0,5}')})?"
)
_ROUNDS_TO_ZERO_PATTERN = _cell_pattern(
    f"(?:(?=[0$,.]*+[eE]){_MANTISSA}{_exponent_pattern('[+-]?', '*')}|{_MANTISSA}{_exponent_pattern('-', '{6,}')})"
)


def parse_money(cell: ColumnOrName) -> Column:
    """Parse US-style amounts such as ``$1,234.50``, ``(45.00)`` for -45, ``+.5`` and ``1e3``.

    Values are rounded to four decimal places and must be below 1e14 in magnitude. Invalid input
    returns null instead of raising. A comma is never a decimal separator, so ``12,50`` is 1250.
    """
    cell = as_column(cell)
    normalized = (
        when(cell.rlike(_PLAIN_NUMBER_PATTERN), cell)
        .when(
            (cell.contains("e") | cell.contains("E"))
            & cell.rlike(_ROUNDS_TO_ZERO_PATTERN),
            "0",
        )
        .when(
            cell.rlike(_VALID_MONEY_PATTERN), translate(cell, f"()$,{WHITE_SPACE}", "-")
        )
    )
    return normalized.try_cast(MONEY)


def total(amount: ColumnOrName) -> Column:
    """Aggregate to the exact sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0))


def share(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` in double precision, or null on division by zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Use as the final step before returning a result."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
