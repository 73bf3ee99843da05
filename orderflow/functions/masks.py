"""Contact-data masks for readers who are not admins.

NULL and empty values pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_email(email: Column) -> Column:
    """Replace the leading run of characters other than '@' with '***'."""
    return F.regexp_replace(email, r"^[^@]+", "***")


def mask_phone(phone: Column) -> Column:
    """Replace every character but the last two with '*'."""
    hidden = F.greatest(F.char_length(phone) - 2, F.lit(0))
    return F.concat(F.repeat(F.lit("*"), hidden), F.right(phone, F.lit(2)))
