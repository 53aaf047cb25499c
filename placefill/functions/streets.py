"""Parse the street name and house number from a combined address field."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

from placefill.functions import text


def house_number(street: Column | str) -> Column:
    """Extract the first digit sequence after whitespace as a string, e.g. '12' from '2e Rokweg 12a'."""
    return text.first_match(text.trim(street), r"(?U)\s([0-9]+)", 1)


def extract_street_name(street: Column | str) -> Column:
    """Return the normalized street name before the house number, or null if it is empty or a placeholder."""
    return text.placeholder_to_null(
        regexp_replace(text.normalize(street), r"(?s) [0-9].*", "")
    )
