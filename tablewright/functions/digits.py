"""Decimal digits of every script, as the JVM's integer parsing accepts them."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decimal_digits() -> tuple[str, str]:
    # Derived from the Unicode database: every character with a decimal digit
    # value, other than ASCII 0-9, paired with its ASCII digit.
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        value = unicodedata.decimal(ch, None)
        if value is not None:
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


_FROM, _TO = _decimal_digits()


def ascii_digits(col: Column) -> Column:
    """Replace decimal digits of any script by ASCII digits."""
    return F.translate(col, _FROM, _TO)


INT_MAX_TEXT = "2147483647"


def int_text_value(col: Column) -> Column:
    """The integer an optional '+' and any-script decimal digits denote.

    Null when the text is not of that form or the value is 2^31 or more.
    """
    norm = ascii_digits(col)
    digits = F.regexp_extract(norm, r"^\+?([0-9]+)\z", 1)
    ok = norm.rlike(r"^\+?[0-9]+\z")
    sig = F.regexp_replace(digits, "^0+", "")
    fits = (F.length(sig) < 10) | ((F.length(sig) == 10) & (sig <= F.lit(INT_MAX_TEXT)))
    return F.when(ok & fits, F.when(sig == "", F.lit(0)).otherwise(sig.try_cast("int")))
