"""Match province names in headings, option lists and page text."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrays_zip,
    coalesce,
    get,
    lit,
    lower,
    split,
    transform,
)

from placefill.errors import InputError
from placefill.functions import arrays, text

MAX_SPELLINGS = 10_000

# Dutch provinces from north to south, mapped to the alternative spellings found on pages.
DUTCH_PROVINCES = {
    "groningen": (),
    "friesland": ("fryslân", "fryslan"),
    "drenthe": (),
    "overijssel": ("overijsel",),
    "flevoland": (),
    "gelderland": (),
    "utrecht": (),
    "noord-holland": ("noord holland",),
    "zuid-holland": ("zuid holland",),
    "zeeland": (),
    "noord-brabant": ("noord brabant",),
    "limburg": (),
}


@dataclass(frozen=True)
class Provinces:
    """Lookup of ``(spelling, province)`` pairs, ordered by tie-breaking priority.

    The list is configuration and does not grow with the data, so it is embedded in the query plan as a
    literal to avoid a join.
    """

    spellings: tuple[tuple[str, str], ...] = ()

    @classmethod
    def dutch(cls) -> "Provinces":
        """Build the lookup for the twelve Dutch provinces."""
        return cls(
            tuple(
                (spelling, name)
                for name, aliases in DUTCH_PROVINCES.items()
                for spelling in (name, *aliases)
            )
        )

    @classmethod
    def from_table(cls, spellings_df: DataFrame) -> "Provinces":
        """Load ``spelling, province, priority`` rows. Raise ``InputError`` if there are more than ``MAX_SPELLINGS``."""
        rows = spellings_df.orderBy("priority", "province", "spelling").take(
            MAX_SPELLINGS + 1
        )
        if len(rows) > MAX_SPELLINGS:
            raise InputError(
                f"The province list has more than {MAX_SPELLINGS} spellings"
            )
        return cls(tuple((row.spelling, row.province) for row in rows))

    def of_heading(self, heading: Column) -> Column:
        """Return the highest-priority province with a spelling anywhere in the heading, or null."""
        return get(self.mentioned_in(text.normalize(heading)), 0)

    def mentioned_in(self, lowercase_text: Column) -> Column:
        """Return the distinct provinces with a spelling anywhere in the text, in priority order."""
        matches = arrays.bind(
            lowercase_text,
            lambda x: F.filter(
                self._entries(), lambda entry: x.contains(entry["spelling"])
            ),
        )
        return array_distinct(matches["province"])

    def labels(self, comma_list: Column) -> Column:
        """Parse a comma-separated list into distinct labels, mapping known spellings to canonical province names.

        Unrecognized values are kept. A null or empty list means "no filter" and returns null.
        """
        tokens = transform(
            split(text.empty_to_null(comma_list), ","),
            lambda token: lower(text.trim(token)),
        )

        def resolve_label(token: Column) -> Column:
            entry = arrays.find_first(
                self._entries(), lambda entry: entry["spelling"] == token
            )
            return coalesce(entry["province"], token)

        return array_distinct(transform(tokens, resolve_label))

    def is_province(self, label: Column) -> Column:
        """Check whether the label is a canonical province name."""
        return array_contains(self._entries()["province"], label)

    def _entries(self) -> Column:
        spellings = lit([spelling for spelling, _ in self.spellings]).cast(
            "array<string>"
        )
        provinces = lit([province for _, province in self.spellings]).cast(
            "array<string>"
        )
        return arrays_zip(spellings.alias("spelling"), provinces.alias("province"))
