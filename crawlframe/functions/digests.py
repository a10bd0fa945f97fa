"""Payload digests as archive records write them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The digits of ``conv`` in base 32, and those of RFC 4648.
POSITIONAL_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(data: Column) -> Column:
    """SHA-1 of binary data in upper-case Base32 (32 characters)."""
    digest = F.sha1(data)
    # Ten hexadecimal digits are 40 bits, which are eight digits in base 32.
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), POSITIONAL_DIGITS, BASE32_DIGITS)
