"""Member lookup statuses, which lookup files encode as messages in the name column."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, lit, when

from placefill.functions import text

FOUND = "found"

# Messages written to the name column when a lookup finds no member, keyed by status.
STATUS_MESSAGES = {
    "none": "Geen FNRS-bedrijf",
    "no_link": "Geen klikbaar resultaat",
    "mismatch": "Geen FNRS-bedrijf (postcode mismatch)",
    "error": "Fout",
}


def notice(status: Column) -> Column:
    """Return the message for a status, or null for 'found'."""
    return coalesce(
        *(when(status == code, message) for code, message in STATUS_MESSAGES.items())
    )


def parse_status(name: Column) -> Column:
    """Return the status whose message equals the name, or 'found' for any other value, including null."""
    return coalesce(
        *(when(name == message, code) for code, message in STATUS_MESSAGES.items()),
        lit(FOUND)
    )


def is_hit(name: Column) -> Column:
    """Check whether a lookup row is usable for enrichment: its name is null or does not start with a status message.

    This also excludes real names that happen to start with a status message, such as 'Fouthoeve'.
    """
    return ~greatest(
        *(
            text.null_to_empty(name).startswith(message)
            for message in STATUS_MESSAGES.values()
        )
    )


def is_miss(name: Column) -> Column:
    """Check whether the lookup succeeded but found no member for the postcode."""
    return text.null_to_empty(name).startswith("Geen ")
