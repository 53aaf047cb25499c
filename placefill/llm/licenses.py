"""Detect short license notices, tolerating typos and OCR errors, and report their spans.

A notice that allows k edits is split into k + 1 seeds, at least one of which must match exactly. An Aho-Corasick
automaton finds all seeds in a single pass, and the fuzzy matcher only runs on a small window around each hit.
Texts and notices are normalized to words delimited by single spaces, with A-Z lower-cased.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_letters, digits

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from placefill.llm import rows

CHARS_PER_EDIT = 10

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_WORD = r"[0-9A-Za-z\x80-\U0010FFFF]+"
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte) in ascii_letters + digits else ord(" ")
    for byte in range(256)
).lower()

_INTEGER_FIELDS = [(name, pa.int64()) for name in ("word", "start", "end", "edits")]
_MATCH_TYPE = pa.struct(
    [
        ("label", pa.string()),
        ("phrase", pa.string()),
        *_INTEGER_FIELDS,
        ("score", pa.float64()),
    ]
)
_RESULT_TYPE = pa.struct([("n_words", pa.int64()), ("matches", pa.list_(_MATCH_TYPE))])


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase that declares a license.

    Numbers and uppercase words in the phrase must match without edits, since a single edit there can identify a
    different license: MIT vs. MPL, GPL vs. LGPL, version 2 vs. version 3.
    """

    label: str
    phrase: str


# Standard phrases for common licenses.
LICENSE_NOTICES = (
    LicenseNotice("mit", "under the MIT license"),
    LicenseNotice("mit", "spdx license identifier MIT"),
    LicenseNotice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    LicenseNotice("apache-2", "apache license version 2"),
    LicenseNotice("apache-2", "apache license 2"),
    LicenseNotice("apache-2", "spdx license identifier apache 2"),
    LicenseNotice("bsd", "under the BSD license"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms"),
    LicenseNotice("gpl-2", "GNU general public license version 2"),
    LicenseNotice("gpl-2", "spdx license identifier GPL 2"),
    LicenseNotice("gpl-3", "GNU general public license version 3"),
    LicenseNotice("gpl-3", "spdx license identifier GPL 3"),
    LicenseNotice("lgpl", "GNU lesser general public license"),
    LicenseNotice("agpl", "GNU affero general public license"),
    LicenseNotice("mpl-2", "mozilla public license version 2"),
    LicenseNotice("mpl-2", "mozilla public license v 2"),
    LicenseNotice("cc0", "CC0 1 0"),
    LicenseNotice("cc-by", "CC BY 3 0"),
    LicenseNotice("cc-by", "CC BY 4 0"),
    LicenseNotice("cc-by", "creative commons attribution 4 0"),
    LicenseNotice("cc-by-sa", "CC BY SA"),
    LicenseNotice("cc-by-sa", "creative commons attribution sharealike"),
    LicenseNotice("cc-by-nd", "CC BY ND"),
    LicenseNotice("cc-by-nd", "creative commons attribution noderivatives"),
    LicenseNotice("cc-by-nc", "CC BY NC"),
    LicenseNotice("cc-by-nc", "creative commons attribution noncommercial"),
    LicenseNotice("public-domain", "released into the public domain"),
    LicenseNotice("all-rights-reserved", "all rights reserved"),
)


def scan(
    docs: DataFrame,
    notices: Sequence[LicenseNotice] = LICENSE_NOTICES,
    chars_per_edit: int = CHARS_PER_EDIT,
) -> DataFrame:
    """Scan each document's full ``text`` and add ``n_words`` and all ``matches``, ordered by position.

    A notice allows one insertion, deletion or substitution per ``chars_per_edit`` characters of its length. A
    match contains the notice's ``label`` and ``phrase``, the zero-based index of its first ``word``, its ``start``
    and ``end`` code point offsets in the original text, its number of ``edits``, and a ``score`` that is 1 for an
    exact match. All exact matches are reported, even if they overlap; a fuzzy match is dropped if it overlaps a
    better match of the same notice.

    Null or empty text has no words and no matches. Rows are scanned independently, including duplicates. Existing
    ``n_words`` and ``matches`` columns are overwritten and others are preserved. Empty input gives empty output.
    """
    if (
        not notices
        or not all(_normalize_words(notice.phrase) for notice in notices)
        or chars_per_edit < 2
    ):
        raise ValueError(
            "A scan needs notices, each with a word, and at least two characters for an edit"
        )

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(notices, chars_per_edit)
        for texts in batches:
            yield pa.array(
                [scanner.scan(text.as_py() or "") for text in texts], _RESULT_TYPE
            )

    return rows.with_fields(
        docs, arrow_udf(scan_batches, from_arrow_type(_RESULT_TYPE))("text")
    )


class _Verifier:
    """Verifies candidate matches for one notice. The phrase is space-padded so exact matches cover whole words."""

    def __init__(self, notice: LicenseNotice, chars_per_edit: int):
        self.notice = notice
        self.sought = _join_padded(_normalize_words(notice.phrase))
        self.max_edits = len(self.sought.strip()) // chars_per_edit
        words = regex.findall(_WORD, notice.phrase)
        self._fixed = [
            _join_padded(_normalize_words(word))
            for word in words
            if word.isupper() or word.isdigit()
        ]
        self._pattern = regex.compile(
            f"(?b)(?:{regex.escape(self.sought)}){{e<={self.max_edits}}}"
        )

    def seeds(self) -> Iterator[tuple[str, int]]:
        """Return ``(seed, end_offset)`` pairs. Any match within the edit limit contains at least one seed intact."""
        bounds = [
            len(self.sought) * part // (self.max_edits + 1)
            for part in range(self.max_edits + 2)
        ]
        return ((self.sought[start:end], end) for start, end in zip(bounds, bounds[1:]))

    def matches(
        self, normalized: str, starts: set[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(edits, start, end)`` for matches near the candidate start offsets, excluding the space padding."""
        covered = bytearray(len(normalized))
        for edits, start, end in sorted(
            {match for start in starts if (match := self._verify(normalized, start))}
        ):
            if edits == 0 or not any(covered[start:end]):
                covered[start:end] = b"\1" * (end - start)
                yield edits, start, end

    def _verify(self, normalized: str, start: int) -> tuple[int, int, int] | None:
        if start >= 0 and normalized.startswith(self.sought, start):
            return 0, start + 1, start + len(self.sought) - 1
        match = self._pattern.search(
            normalized,
            max(start - self.max_edits, 0),
            start + len(self.sought) + self.max_edits,
        )
        if not match or not all(
            word in normalized[max(match.start() - 1, 0) : match.end() + 1]
            for word in self._fixed
        ):
            return None
        return (
            sum(match.fuzzy_counts),
            match.start() + match[0].startswith(" "),
            match.end() - match[0].endswith(" "),
        )


class _Scanner:
    def __init__(self, notices: Sequence[LicenseNotice], chars_per_edit: int):
        verifiers_by_seed = defaultdict(list)
        for notice in dict.fromkeys(notices):
            verifier = _Verifier(notice, chars_per_edit)
            for seed, end in verifier.seeds():
                verifiers_by_seed[seed].append((verifier, end))
        self._seeds = ahocorasick.Automaton()
        for seed, verifiers in verifiers_by_seed.items():
            self._seeds.add_word(seed, verifiers)
        self._seeds.make_automaton()

    def scan(self, text: str) -> dict:
        words = _normalize_words(text)
        normalized = _join_padded(words)
        candidates = defaultdict(set)
        for last_index, verifiers in self._seeds.iter(normalized):
            for verifier, seed_end in verifiers:
                candidates[verifier].add(last_index + 1 - seed_end)
        matches = [
            (verifier, *match)
            for verifier, starts in candidates.items()
            for match in verifier.matches(normalized, starts)
        ]
        return {
            "n_words": len(words),
            "matches": _map_to_original_offsets(text, matches) if matches else [],
        }


def _map_to_original_offsets(
    text: str, normalized_matches: list[tuple[_Verifier, int, int, int]]
) -> list[dict]:
    """Map matches in the normalized text to word indices and code point offsets in the original text."""
    spans = np.array([word.span() for word in regex.finditer(_WORD, text)])
    lengths = spans[:, 1] - spans[:, 0]
    normalized_starts = np.cumsum(lengths + 1) - lengths
    shifts = spans[:, 0] - normalized_starts
    matches = []
    for verifier, edits, start, end in normalized_matches:
        first_word, last_word = (
            np.searchsorted(normalized_starts, [start, end - 1], "right") - 1
        )
        location = {
            "word": first_word,
            "start": start + shifts[first_word],
            "end": end + shifts[last_word],
        }
        matches.append(
            {
                **vars(verifier.notice),
                **location,
                "edits": edits,
                "score": 1 - edits / len(verifier.sought),
            }
        )
    return sorted(
        matches, key=lambda match: (match["start"], match["label"], match["phrase"])
    )


def _normalize_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def _join_padded(words: list[bytes]) -> str:
    return f" {b' '.join(words).decode()} "
