"""Text cleansing expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels for card payments by status; every other method or status is offline.
# "online-sucess" keeps the spelling the downstream reports already use.
CARD_PAYMENT_LABELS = (
    ("Card", "Success", "online-sucess"),
    ("Card", "Failed", "online-failed"),
    ("Card", "Pending", "online-pending"),
)
OFFLINE_LABEL = "offline"


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, one space, last name; NULL when either part is NULL.

    Parts are not trimmed, so padding in the source survives.
    """
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)


def digits_only(c: str | Column) -> Column:
    """Keep ASCII 0-9 only: separators, prefixes' punctuation, letters and
    full-width digits go; 'n/a' becomes ''; NULL stays NULL."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, "[^0-9]", "")


def case_label(rules: Sequence[tuple[str, str, str]], a: str | Column, b: str | Column,
               default: str) -> Column:
    """First matching label over exact, case-sensitive equalities ``a == x AND b == y``.

    NULL inputs never match, so they take the default.
    """
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    out = None
    for x, y, label in rules:
        cond = (a == F.lit(x)) & (b == F.lit(y))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def online_payment_status(method: str | Column = "payment_method",
                          status: str | Column = "payment_status") -> Column:
    """Online label of a payment: only exact 'Card' payments are online."""
    return case_label(CARD_PAYMENT_LABELS, method, status, OFFLINE_LABEL)


def utf8_text(c: str | Column) -> Column:
    """Bytes to text; invalid UTF-8 sequences become U+FFFD."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(c.cast("string"))


def is_valid_utf8(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.is_valid_utf8(c.cast("string"))
