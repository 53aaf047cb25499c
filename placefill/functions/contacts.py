"""Parse phone numbers and company (KVK) numbers, which share one column in the directory files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lpad,
    regexp_replace,
    right,
    when,
)

from placefill.functions import text

# The search pattern finds a phone number in free text. The full-match patterns validate a cell with separators removed.
PHONE_SEARCH_PATTERN = r"(?U)(?:\+31|0031|0)[1-9][0-9](?:[\s-]?[0-9]){7,8}\b"
PHONE_FULLMATCH_PATTERN = r"\A(?:\+31|0031|0)[1-9][0-9]{8}\z"
KVK_FULLMATCH_PATTERN = r"\A(?!0+\z)[0-9]{6,8}\z"


def find_phone(free_text: Column) -> Column:
    """Return the first Dutch phone number in the text in its original format, or null."""
    return text.first_match(free_text, PHONE_SEARCH_PATTERN)


def kind(contact: Column | str) -> Column:
    """Classify a contact value as 'phone', 'kvk', 'missing' or 'other'."""
    number = _clean_number(contact)
    return (
        when(number.rlike(KVK_FULLMATCH_PATTERN), "kvk")
        .when(number.rlike(PHONE_FULLMATCH_PATTERN), "phone")
        .when(text.null_to_empty(number).isin("", text.PLACEHOLDER), "missing")
        .otherwise("other")
    )


def phone(contact: Column | str) -> Column:
    """Normalize a phone number to '+31' plus nine digits. Return null for any other value."""
    number = _clean_number(contact)
    return when(
        number.rlike(PHONE_FULLMATCH_PATTERN), concat(lit("+31"), right(number, lit(9)))
    )


def kvk(contact: Column | str) -> Column:
    """Normalize a KVK number to eight digits, restoring leading zeros. Return null for any other value."""
    number = _clean_number(contact)
    return when(number.rlike(KVK_FULLMATCH_PATTERN), lpad(number, 8, "0"))


def normalize_contact_number(contact: Column | str) -> Column:
    """Return the KVK or phone number in canonical form, so equivalent numbers compare equal as strings."""
    return coalesce(kvk(contact), phone(contact))


def _clean_number(contact: Column | str) -> Column:
    return text.drop_float_suffix(regexp_replace(contact, r"(?U)[\s-]+", ""))
