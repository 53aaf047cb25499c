"""Make up a value that looks like another of its kind; built-in functions only.

A value is first brought into a *plain* form, in which its spellings are equal. A lookalike is drawn for the plain
form, and is then *dressed* in the case and punctuation of each mention.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    contains,
    conv,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    substr,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from placefill.functions.arrays import bind, find_first
from placefill.llm.personal_data import GIVEN_NAME, SURNAME

# A character is replaced from the first alphabet that holds it: digits, then the vowels and the consonants of the
# Latin, Cyrillic and Greek scripts. Words so keep their script and can still be pronounced.
ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)

# Endings by which Slavic and Greek surnames show gender.
GENDERED_ENDINGS = "ов ова ев ева ин ина ский ская ski ska ova ová ος ου ης ας".split()

_ALPHANUMERIC = r"[\p{L}\p{N}]"
_PUNCTUATED_KINDS = ("email", "ipv4", "secret")
_STEM_AND_SUFFIX = rf"\A(.+?)({'|'.join(GENDERED_ENDINGS)})?\z"


def plain(kind: Column, value: Column) -> Column:
    """The form in which all spellings of a value are equal. Secrets are taken to the letter."""
    return (
        when(kind.isin("secret", GIVEN_NAME), value)
        .when(kind.isin(*_PUNCTUATED_KINDS), lower(value))
        .otherwise(lower(regexp_replace(value, r"[^\p{L}\p{N}]", "")))
    )


def draw(kind: Column, model: Column, seed: Column) -> Column:
    """A plain value of the same kind and shape as the plain ``model``, with all else decided by the seed.

    Cards keep their network and IBANs their country, and both get valid check digits. Surnames keep a gendered
    ending. Addresses move to a domain that is reserved for examples.
    """
    is_email = kind == "email"
    is_surname = kind == SURNAME
    kept = when(kind == "card", 1).when(kind == "iban", 4).otherwise(0)
    body = (
        when(is_email, regexp_extract(model, "^[^@]*@[^.]*", 0))
        .when(is_surname, regexp_extract(model, _STEM_AND_SUFFIX, 1))
        .otherwise(substr(model, kept + 1))
    )
    tail = (
        when(is_email, ".example.com")
        .when(is_surname, regexp_extract(model, _STEM_AND_SUFFIX, 2))
        .otherwise("")
    )
    checked = bind(
        concat(
            left(model, kept),
            bind(body, lambda signs: _randomize_characters(kind, signs, seed)),
            tail,
        ),
        lambda new: when(kind == "card", _with_luhn_check_digit(new))
        .when(kind == "iban", _with_iban_check_digits(new))
        .otherwise(new),
    )
    octets = transform(
        split(model, r"\."),
        lambda _, i: 1 + _seeded_index(seed, i, when(i == 0, 223).otherwise(254)),
    )
    return when(kind == "ipv4", array_join(octets, ".")).otherwise(checked)


def extend_template(kind: Column, model: Column) -> Column:
    """A model with room for more lookalikes, for shapes of which nearly all are taken."""
    return when(kind == "ipv4", concat(model, lit(".0"))).otherwise(
        concat(left(model, lit(1)), model)
    )


def apply_mention_format(kind: Column, lookalike: Column, mention: Column) -> Column:
    """A plain lookalike with the punctuation and the capitals of a mention."""
    signs = regexp_extract_all(mention, lit(_ALPHANUMERIC), 0)
    cased = zip_with(split(lookalike, ""), signs, _match_case)
    return (
        when((kind == "email") & (mention == upper(mention)), upper(lookalike))
        .when(kind.isin(*_PUNCTUATED_KINDS, GIVEN_NAME), lookalike)
        .otherwise(interleave(split(mention, _ALPHANUMERIC), cased))
    )


def interleave(gaps: Column, items: Column) -> Column:
    """The first gap, the first item, the second gap and so on as one string."""
    return array_join(
        zip_with(gaps, items, lambda gap, item: concat_ws("", gap, item)), ""
    )


def _randomize_characters(kind: Column, model: Column, seed: Column) -> Column:
    """The model with every letter and digit drawn anew from its alphabet. Hex numbers stay hex."""
    is_hex = kind.isin("secret", "ipv6") & model.rlike(r"\A\p{XDigit}+\z")
    alphabets = split(
        concat(when(is_hex, "abcdef ").otherwise(""), lit(" ".join(ALPHABETS))), " "
    )

    def redrawn(sign: Column, i: Column, choices: Column) -> Column:
        stand_in = (
            when(contains(lit("".join(ALPHABETS)), lower(sign)), lower(sign))
            .when(sign.rlike(r"\p{IsCyrillic}"), "я")
            .when(sign.rlike(r"\p{IsGreek}"), "ω")
            .when(sign.rlike(_ALPHANUMERIC), "u")
        )
        alphabet = bind(
            stand_in,
            lambda known: find_first(choices, lambda each: contains(each, known)),
        )
        new = bind(
            alphabet,
            lambda signs: substr(
                signs, 1 + _seeded_index(seed, i, length(signs)), lit(1)
            ),
        )
        return coalesce(bind(new, lambda drawn: _match_case(drawn, sign)), sign)

    def all_redrawn(choices: Column) -> Column:
        return array_join(
            transform(split(model, ""), lambda sign, i: redrawn(sign, i, choices)), ""
        )

    return bind(alphabets, all_redrawn)


def _seeded_index(seed: Column, position: Column, choices: Column) -> Column:
    return pmod(xxhash64(position, seed), choices).cast("int")


def _match_case(sign: Column, example: Column) -> Column:
    return when(example != lower(example), upper(sign)).otherwise(sign)


def _with_luhn_check_digit(number: Column) -> Column:
    payload = left(number, length(number) - 1)
    from_right = split(reverse(payload), "").cast("array<int>")
    weighted = transform(from_right, lambda digit, i: digit * (2 - i % 2))
    total = aggregate(
        weighted,
        lit(0),
        lambda sum_, value: sum_ + when(value > 9, value - 9).otherwise(value),
    )
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _with_iban_check_digits(iban: Column) -> Column:
    country = left(iban, lit(2))
    account = substr(iban, lit(5))
    signs = split(concat(account, country, lit("00")), "")
    values = transform(signs, lambda sign: conv(sign, 36, 10).cast("int"))
    rest = aggregate(
        values,
        lit(0),
        lambda rest, value: (rest * when(value > 9, 100).otherwise(10) + value) % 97,
    )
    return concat(country, lpad((98 - rest).cast("string"), 2, "0"), account)
