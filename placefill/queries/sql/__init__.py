"""Reference implementations of the queries in DuckDB SQL. Each table is read from a view of the same name.

The statements favour clarity and correctness over performance. ``{{name}}`` expands to the statement in
``name.sql``, and upper-case macros such as ``PC6(x)`` expand to the expressions below.
"""

import re
from importlib.resources import files

_SPACE = r"[\pZ\t-\r\x{85}]"
_DUTCH = "'^[0-9]{4}[A-Z]{2}$'"
_TRIMMED = f"regexp_replace(@, '^{_SPACE}+|{_SPACE}+$', '', 'g')"
_COMPACT = f"upper(regexp_replace(@, '{_SPACE}', '', 'g'))"
_SPACELESS = _TRIMMED.replace("@", "upper(replace(@, ' ', ''))")
_MACROS = {
    "TRIMMED": _TRIMMED,
    "COMPACT": _COMPACT,
    "SPACELESS": _SPACELESS,
    "PC6": f"nullif(regexp_extract({_COMPACT}, {_DUTCH}), '')",
    "LOOKUP_KEY": f"nullif(regexp_extract({_SPACELESS}, {_DUTCH}), '')",
    "FOLDED": f"nullif(nullif(lower(regexp_replace({_TRIMMED}, '{_SPACE}+', ' ', 'g')), ''), 'n.v.t.')",
    "NON_BLANK": f"CASE WHEN {_TRIMMED} <> '' THEN @ END",
    "NO_FLOAT_SUFFIX": r"regexp_replace(@, '\.0$', '')",
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_MACROS)})\(([\w.]+)\)")


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def render_statement(name: str) -> str:
    """Return a query's SQL with all macros and statement references expanded."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    expanded = _MACRO_CALL_PATTERN.sub(
        lambda match: _MACROS[match[1]].replace("@", match[2]), template
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"({render_statement(match[1])})", expanded
    )
