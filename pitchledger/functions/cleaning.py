"""Parse the site's Spanish-formatted cells into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    substring_index,
    translate,
    when,
)

from pitchledger.functions.text import contains_any, strip, to_date, to_integer

# Money unit suffixes and their powers of ten. "mill." comes first because it contains "mil".
MONEY_UNITS = {"mill.": 6, "mil": 3}
# Spanish for "days", with and without the accent.
DAY_WORDS = ("dias", "días")
# Placeholders the site uses for missing values.
MISSING_VALUE_MARKERS = ("", "-")


def clean_money(text: Column) -> Column:
    """Parse ``4,10 mill. €`` or ``800 mil €`` into whole euros; return 0 if there is no unit or valid number."""
    # Drop the euro sign and lowercase the unit; any other letter makes the number unparseable anyway.
    amount = translate(text, "MIL€", "mil")
    euros = lit(None)
    for unit, exponent in reversed(MONEY_UNITS.items()):
        number = strip(translate(replace(amount, lit(unit)), ",", "."))
        euros = when(
            amount.contains(unit), _shift_decimal_point(number, exponent)
        ).otherwise(euros)
    return coalesce(euros, lit(0))


def _shift_decimal_point(number: Column, places: int) -> Column:
    """Multiply a decimal string by a power of ten without rounding error; in doubles, 4.10 million is 4,099,999.99."""
    fraction = rpad(regexp_extract(number, r"\.([0-9]*)", 1), places, "0")
    digits = concat(substring_index(number, ".", 1), fraction)
    return when(
        number.rlike(r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"),
        digits.try_cast("bigint"),
    )


def extract_age_text(text: Column) -> Column:
    """The ``24`` of ``14/03/2001 (24)``, or the whole cell if it has no bracket."""
    return when(
        text.contains("("), translate(substring_index(text, "(", -1), ")", "")
    ).otherwise(text)


def clean_age(text: Column) -> Column:
    """Parse the age in years, or return null if ``extract_age_text`` does not yield an integer."""
    return to_integer(strip(extract_age_text(text)))


def clean_position(text: Column, player_name: Column) -> Column:
    """Remove the player's name from the position cell; return an empty string if the cell is null."""
    return coalesce(strip(replace(text, player_name)), lit(""))


def clean_height(text: Column) -> Column:
    """Convert metres with two decimals, such as ``1,85 m``, to centimetres; return null for other formats."""
    return translate(regexp_extract(text, r"[0-9][.,][0-9]{2}", 0), ".,", "").try_cast(
        "bigint"
    )


def clean_contract_end(text: Column) -> Column:
    """Parse a day-first date such as ``30/06/2027``; return null for other formats."""
    date_pattern = r"\A([0-9]+)/([0-9]+)/([0-9]+)\z"
    return when(
        text.rlike(date_pattern),
        to_date(regexp_replace(text, date_pattern, "$3-$2-$1")),
    )


def clean_count(text: Column) -> Column:
    """Parse a count such as ``2.340'``; return 0 for a blank or a dash, and null if it is unparseable."""
    digits = strip(translate(text, "'.", ""))
    return when(digits.isin(*MISSING_VALUE_MARKERS), 0).otherwise(to_integer(digits))


def clean_days_out(cells: Column) -> Column:
    """Extract the first integer from the first cell containing one of ``DAY_WORDS``, defaulting to 0."""
    cell = get(F.filter(cells, lambda text: contains_any(text, DAY_WORDS)), 0)
    return coalesce(regexp_extract(cell, "[0-9]+", 0).try_cast("bigint"), lit(0))
