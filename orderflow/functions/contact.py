"""Format checks for customer e-mails and phones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# local@domain: exactly one '@', both parts non-empty, no white space, a '.' in the domain.
# White space is any Unicode separator or control space.
EMAIL_FORM = r"^[^@\p{Z}\t\n\r\f\x0B\x85]+@[^@\p{Z}\t\n\r\f\x0B\x85]*\.[^@\p{Z}\t\n\r\f\x0B\x85]*\z"
# Separators a phone may carry; they are removed before counting digits.
PHONE_SEPARATORS = r"[ +()\-]"
PHONE_FORM = r"^[0-9]{8,}\z"


def email_is_malformed(email: Column) -> Column:
    """True for NULL, empty or ill-formed e-mail text."""
    return F.coalesce(~email.rlike(EMAIL_FORM), F.lit(True))


def phone_is_malformed(phone: Column) -> Column:
    """True for NULL phones, or fewer than 8 digits once separators are removed, or other characters."""
    digits = F.regexp_replace(phone, PHONE_SEPARATORS, "")
    return F.coalesce(~digits.rlike(PHONE_FORM), F.lit(True))
