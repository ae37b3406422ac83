"""Helpers for log sequence numbers (LSNs), which identify positions in a source's change log.

An LSN is 80 bits wide, so it does not fit in a long. Log rows store it as 10 bytes. Checkpoints and
reports store it as a hex string: ``0x`` and 20 upper-case digits. Both formats sort in log order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

LSN_DIGITS = 20
ZERO_LSN = "0x" + "0" * LSN_DIGITS


def checked_lsn(text: str) -> str:
    """Validate and return an LSN string. Non-canonical ones are rejected as they sort wrongly."""
    if not re.fullmatch(rf"0x[0-9A-F]{{{LSN_DIGITS}}}", text):
        raise ValueError(
            f"{text!r} is not 0x followed by {LSN_DIGITS} upper-case hex digits"
        )
    return text


def lsn_to_hex(lsn: Column | str) -> Column:
    """Convert a binary LSN to its canonical hex string."""
    return F.concat(F.lit("0x"), F.hex(lsn))


def lsn_to_binary(text: Column) -> Column:
    """Convert a canonical hex LSN to binary."""
    return F.unhex(F.substring(text, 3, LSN_DIGITS))


def lsn_literal(text: str | None) -> Column:
    """Return an LSN as a binary literal, which enables Parquet row-group pruning."""
    if text is None:
        return F.lit(None).cast("binary")
    return F.lit(bytes.fromhex(checked_lsn(text)[2:]))


def normalize_lsn(text: Column) -> Column:
    """Normalize a hex LSN to the canonical format, or return null if it is invalid."""
    digits = F.regexp_extract(
        text, rf"\A *(?:0[xX])?([0-9a-fA-F]{{1,{LSN_DIGITS}}}) *\z", 1
    )
    return F.when(
        digits != "", F.concat(F.lit("0x"), F.lpad(F.upper(digits), LSN_DIGITS, "0"))
    )
