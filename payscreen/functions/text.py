"""Text built from numbers and strings: alert reasons, review amounts, shapes."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def double_text(x: Column) -> Column:
    """Spark's text for a double: shortest round-trip digits, ``1500.0``,
    ``1.0E7`` from ten million up, ``NaN``."""
    return x.cast("string")


def plain_number_text(x: Column) -> Column:
    """A double as the shortest plain decimal, without a trailing ``.0``.

    1500.0 gives 1500, 1000.01 gives 1000.01, 1.0E7 gives 10000000 and
    1.0E-4 gives 0.0001; NaN and the infinities keep their names. Built from
    the shortest round-trip digits by moving the decimal point, so no digit
    is invented or lost.
    """
    s = x.cast("string")
    mantissa = F.substring_index(s, "E", 1)
    exponent = F.substring_index(s, "E", -1).cast("int")
    negative = mantissa.startswith("-")
    unsigned = F.regexp_replace(mantissa, "^-", "")
    digits = F.regexp_replace(F.regexp_replace(unsigned, r"\.", ""), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    int_len = exponent + F.lit(1)
    n = F.length(digits)
    shifted = (
        F.when(
            exponent < 0,
            F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - F.lit(1)), digits),
        )
        .when(n <= int_len, F.concat(digits, F.repeat(F.lit("0"), int_len - n)))
        .otherwise(F.concat(digits.substr(F.lit(1), int_len), F.lit("."), digits.substr(int_len + F.lit(1), n)))
    )
    scientific = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), shifted)
    return F.when(s.contains("E"), scientific).otherwise(F.regexp_replace(s, r"\.0$", ""))


def high_value_reason(amount: Column) -> Column:
    return F.concat(F.lit("High amount: $"), double_text(amount))


def frequency_reason(count: Column, duration_text: str) -> Column:
    return F.concat(F.lit("Multiple transactions: "), count.cast("string"), F.lit(f" in {duration_text}"))


def location_reason(count: Column, duration_text: str) -> Column:
    return F.concat(F.lit("Multiple locations: "), count.cast("string"), F.lit(f" in {duration_text}"))


def country_reason(count: Column, duration_text: str) -> Column:
    return F.concat(F.lit("Multiple countries: "), count.cast("string"), F.lit(f" in {duration_text}"))


def review_amount(amount: Column, currency: Column) -> Column:
    """The dashboard's amount text, such as ``$1500 EUR``; null without amount or currency."""
    return F.concat(F.lit("$"), plain_number_text(amount), F.lit(" "), currency)


def digit_shape(text: Column) -> Column:
    """The text with every ASCII digit replaced by ``d``."""
    return F.translate(text, "0123456789", "dddddddddd")


def clean_location(location: Column) -> Column:
    """Location after Unicode NFC normalisation, trimming and lower-casing.

    Spark has no Unicode normalisation built in, so this one small helper runs
    in Python, Arrow-batched. Callers apply it to distinct values only. It is
    sent to the executors by value, so they need no copy of this package.
    """

    def clean(texts: pd.Series) -> pd.Series:
        from unicodedata import normalize

        return texts.map(lambda s: None if s is None else normalize("NFC", s).strip().lower())

    return F.pandas_udf(clean, T.StringType())(F.col(location) if isinstance(location, str) else location)
