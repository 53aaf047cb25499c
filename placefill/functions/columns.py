"""Helpers for naming columns and resolving them in files with manually entered headers."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from placefill.errors import InputError


def quoted(name: str) -> str:
    """Quote a name as an SQL identifier. The name may contain dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name."""
    return col(quoted(name))


def struct(**fields: Column) -> Column:
    """Build a struct, using the keyword names as field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def find(names: Sequence[str], substring: str) -> str | None:
    """Return the first name containing the substring (case-insensitive), or None."""
    return next((name for name in names if substring.lower() in name.lower()), None)


def require_column(names: Sequence[str], substring: str) -> str:
    """Like :func:`find`, but raise ``InputError`` if no column matches."""
    name = find(names, substring)
    if name is None:
        raise InputError(
            f"No column name contains {substring!r}; the columns are {list(names)}"
        )
    return name


def make_names_unique(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Append '_2', '_3' and so on to names that collide with an earlier name or ``taken``, ignoring case."""
    used_names = {name.lower() for name in taken}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in used_names:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used_names.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names
