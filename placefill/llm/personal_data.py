"""Find personal data and secrets in a text; built-in functions only.

Formats decide, not check digits: a mistyped card number still belongs to somebody. A person is found by a title
or a known given name before a capitalised word, in Latin, Cyrillic or Greek script. The words of that name then
count wherever they stand in the same text.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    flatten,
    lit,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    transform,
    when,
)

from placefill.functions import columns

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Hannah Isabel Jane
        Jennifer Jessica Julia Karen Katrin Laura Linda Lisa Lucía Maria María Marie Mary Monika Olivia Patricia Petra
        Priya Sabine Sarah Sofia Sophie Susan""".split(),
    (
        "latin",
        "male",
    ): """Ahmed Andreas Andrew Antonio Bob Carlos Charles Daniel David Diego François Hans Jacques
        James Javier John José Joseph Juan Klaus Louis Luis Matthew Michael Miguel Paul Pedro Peter Pierre Rahul
        Richard Robert Stefan Thomas William Wolfgang""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    ("greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Herrn Frau Monsieur Madame Mme Señor Señora Sr Sra Господин Госпожа".split()

GIVEN_NAME, SURNAME = "given_name", "surname"


@dataclass(frozen=True)
class PiiFormat:
    """How a kind of value is written. The ``lead`` before it tells nothing about a person and stays."""

    kind: str
    value: str
    lead: str = ""


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]{1,4}"
_SECRET_WORD = (
    r"(?i:passw(?:or)?d|pwd|secret|token|(?:api|access|secret|private)[_-]?key)[\x22']?"
)
_ASSIGNMENT = r" {0,3}(?:= {0,3}[\x22']?|: {0,3}(?:[\x22']|(?=[^\s\d]{0,40}\d)))"

# Where formats overlap, the first one counts.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    ),
    PiiFormat("secret", r"[^\s\x22']{3,}[\p{L}\p{N}]", _SECRET_WORD + _ASSIGNMENT),
    PiiFormat("secret", "[A-Z0-9]{16}", "A[KS]IA"),
    PiiFormat(
        "secret",
        r"[\w.-]{15,}\p{Alnum}",
        "(?:gh[pousr]_|xox[abp]-|sk_live_|sk_test_|sk-|Bearer )",
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?(?![A-Z]{4})[A-Z0-9]{4}){1,6}(?: ?\d{1,3})?",
    ),
    PiiFormat("card", r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}"),
    PiiFormat("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    PiiFormat(
        "ipv6", rf"{_HEX}(?:(?::{_HEX}){{7}}|(?::{_HEX}){{1,5}}:(?::{_HEX}){{1,5}})"
    ),
    PiiFormat(
        "phone", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}", r"(?:\+\d{1,3}[ .-]?)?"
    ),
    PiiFormat(
        "phone", r"\(?\d(?:[ ().-]{0,2}\d){6,11}", r"\+(?:\d{1,3}[ .-]|[17]|\d\d)"
    ),
    PiiFormat("phone", r"[1-9]\d{0,3}[ /-]\d{3,4} ?\d{3,4}|[1-9](?:[ .]\d\d){4}", "0"),
)

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
# What most of a text is, and no format starts with. Ruling it out first spares trying each format on each word.
_PROSE = r"\s|(?!Bearer )\p{L}\p{Ll}*+[,.]?+\s++\p{L}"
_NAME = rf"(?:\p{{Lu}}')?\p{{Lu}}\p{{Ll}}{{1,40}}(?:-?\p{{Lu}}\p{{Ll}}{{1,40}})?{_END}"
_KNOWN_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_PERSON = (
    rf"(?=\p{{Lu}}){_START}(?=\p{{L}}++\.? \p{{Lu}})"
    rf"(?:(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}+|(?=(?:{'|'.join(_KNOWN_GIVEN_NAMES)}) {_NAME}))({_NAME}(?: {_NAME}){{0,2}})"
)


def build_mention_pattern(text: Column) -> Column:
    """The regular expression for all mentions in this text: the formats, and the words of its persons' names."""
    formats = "|".join(f"{each.lead}(?:{each.value})" for each in PII_FORMATS)
    persons = regexp_extract_all(text, lit(_PERSON), 1)
    name_words = array_distinct(
        flatten(transform(persons, lambda person: split(person, " ")))
    )
    # In descending order a double-barrelled name comes before its first half.
    choices = concat_ws(
        "|", lit(f"(?!{_PROSE})(?:{formats})"), sort_array(name_words, asc=False)
    )
    return concat(lit(f"{_START}(?:"), choices, lit(f"){_END}"))


def mentions(text: Column, text_pattern: Column) -> Column:
    """``kind, lead, value`` for each match of the text's :func:`pattern`, in order."""

    def told_apart(match: Column) -> Column:
        readings = []
        for each in PII_FORMATS:
            whole = rf"\A({each.lead})({each.value})\z"
            lead, value = (regexp_extract(match, whole, group) for group in (1, 2))
            readings.append(
                when(
                    match.rlike(whole),
                    columns.struct(kind=lit(each.kind), lead=lead, value=value),
                )
            )
        name_kind = when(
            match.rlike(rf"\A(?:{'|'.join(_KNOWN_GIVEN_NAMES)})\z"), GIVEN_NAME
        ).otherwise(SURNAME)
        return coalesce(
            *readings, columns.struct(kind=name_kind, lead=lit(""), value=match)
        )

    return transform(regexp_extract_all(text, text_pattern, 0), told_apart)
