"""Product keys: the 9-digit labeler-plus-product code.

Claims carry an 11-digit package code whose first 9 characters are the product
key. Directory records carry ``labeler-product`` text with varied padding; the
key zero-pads the labeler to 5 and the product to 4 digits, never cutting a
longer part, and is NULL unless the text has exactly one dash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _zero_pad(c: Column, width: int) -> Column:
    # lpad alone would cut a longer value; keep such values whole.
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))


def directory_key(c="product_ndc") -> Column:
    """9-digit key of a ``labeler-product`` code, or NULL."""
    parts = F.split(_col(c), "-", -1)
    return F.when(
        F.size(parts) == 2,
        F.concat(_zero_pad(parts.getItem(0), 5), _zero_pad(parts.getItem(1), 4)),
    )


def claim_key(c="ndc") -> Column:
    """9-digit product key of an 11-digit package code."""
    return F.substring(_col(c), 1, 9)
