"""File suffixes, separators and headers of the user-facing CSV inputs and outputs."""

DIRECTORY_SUFFIX = "_manege.csv"
LOCATION_SUFFIX = "_locaties.csv"
KEY_LIST_SUFFIX = "_postcodes.csv"

DIRECTORY_SEPARATOR = ","
LOCATION_SEPARATOR = ";"

# Maps standard column names to the header names in directory and lookup files.
DIRECTORY_HEADER = {
    "postcode": "Postcode",
    "name": "Naam manege",
    "street": "Straat en huisnummer",
    "town": "Plaats",
    "contact": "Telefoonnummer (indien beschikbaar)",
}

# Location files have no fixed header, so each standard name resolves to the first column containing its keyword.
LOCATION_HEADER_KEYWORDS = {
    "postcode": "postcode",
    "name": "naam",
    "street": "straat",
    "town": "plaats",
    "phone": "tel",
}
KVK_HEADER_KEYWORD = "kvk"

KEY_LIST_HEADER = "postcodes"
