"""Filter out low-quality documents with cost-ordered rules, using only built-in Spark functions.

A document is kept if no rule rejects it, so rule order affects the cost but never the result. A :class:`Cascade`
profiles each rule's runtime and rejection count on a sample, then orders the rules by rejections per second.
Evaluation short-circuits at the first rule that a document fails.

The rules apply to any language that separates words with spaces.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from placefill.functions import columns
from placefill.functions.arrays import bind, span
from placefill.llm import rows
from placefill.sources.scratch import materialize

MIN_WORDS = 10
WINDOW_WORDS = 5
SAMPLE_ROWS = 500

# Minimum rule cost, as a fraction of the time to read and split the sample. Anything lower is timing noise.
_MIN_COST = 0.05


@dataclass(frozen=True)
class Text:
    """A non-null text column and its word array, with methods that compute text metrics."""

    text: Column
    words: Column

    def n_words(self) -> Column:
        return _size(self.words)

    def word_chars(self) -> Column:
        """Count the code points in all words."""
        return length(array_join(self.words, "")).cast("bigint")

    def n_symbols(self) -> Column:
        return self.n_matches("[#*$%&|<>]")

    def n_matches(self, pattern: str) -> Column:
        return regexp_count(self.text, lit(pattern)).cast("bigint")

    def n_stutters(self) -> Column:
        """Count the words that repeat the immediately preceding word."""
        return _size(
            F.filter(self.words, lambda word, i: word == get(self.words, i - 1))
        )

    def lines(self) -> Column:
        """Return the non-blank lines."""
        return F.filter(split(self.text, "\n"), lambda line: line.rlike(rows.WORD))

    def n_dup_lines(self) -> Column:
        """Count the non-blank lines that duplicate an earlier line."""
        return bind(self.lines(), _count_duplicates)

    def n_repeat_words(self) -> Column:
        """Count the words covered by duplicate 5-grams, including their first occurrences.

        The n-grams are only sorted for texts with duplicate n-gram hashes, so most texts skip the sort.
        """
        starts = span(lit(0), size(self.words) - (WINDOW_WORDS - 1))

        def get_ngram(start: Column) -> list[Column]:
            return [self.words[start + offset] for offset in range(WINDOW_WORDS)]

        def find_duplicate_starts(sorted_ngrams: Column) -> Column:
            def is_duplicate(ngram: Column, i: Column) -> Column:
                return ngram["words"].isin(
                    get(sorted_ngrams, i - 1)["words"],
                    get(sorted_ngrams, i + 1)["words"],
                )

            return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

        def count_covered_words(dup_starts: Column) -> Column:
            counts = transform(
                dup_starts,
                lambda start, i: least(
                    get(dup_starts, i + 1) - start, lit(WINDOW_WORDS)
                ),
            )
            return aggregate(
                counts, lit(0).cast("bigint"), lambda acc, count: acc + count
            )

        hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
        ngrams = transform(
            starts,
            lambda start: columns.struct(
                words=concat_ws(" ", *get_ngram(start)), start=start
            ),
        )
        exact_count = bind(
            bind(sort_array(ngrams), find_duplicate_starts), count_covered_words
        )
        return when(bind(hashes, _count_duplicates) > 0, exact_count).otherwise(0)


@dataclass(frozen=True)
class Rule:
    """A named predicate that is true for texts that should be rejected."""

    name: str
    rejects: Callable[[Text], Column]


def _is_too_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    return 100 * n_repeat_words > 20 * n_words


BASE_RULES = (
    Rule("too_short", lambda text: text.n_words() < MIN_WORDS),
    Rule(
        "repeated_passages",
        lambda text: _is_too_repetitive(text.n_repeat_words(), text.n_words()),
    ),
)
RULES = (
    *BASE_RULES,
    Rule(
        "repeated_lines",
        lambda text: bind(
            text.lines(), lambda lines: 2 * _count_duplicates(lines) > _size(lines)
        ),
    ),
    Rule("stutter", lambda text: 3 * text.n_stutters() > text.n_words()),
    Rule("symbols", lambda text: 10 * text.n_symbols() > text.n_words()),
    Rule(
        "shouting",
        lambda text: 2 * text.n_matches(r"\p{Lu}")
        > text.word_chars() - text.n_matches(r"\p{Punct}"),
    ),
    Rule(
        "few_letters",
        lambda text: 3 * text.n_matches(r"[^\p{L}\p{M}\s]") > 2 * text.word_chars(),
    ),
    Rule(
        "word_length",
        lambda text: ~text.word_chars().between(
            2 * text.n_words(), 20 * text.n_words()
        ),
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """A rule with its runtime on the sample and its rejection rate among the rows that pass earlier rules."""

    rule: Rule
    seconds: float
    rejection_rate: float


@dataclass(frozen=True)
class Cascade:
    """A sequence of quality rules in evaluation order.

    Each row is evaluated independently on its full ``text``, regardless of length or duplicates. Null text is
    treated as empty, which the default rules reject. Other columns are preserved, and empty input gives empty output.
    """

    steps: tuple[RuleProfile, ...]

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        rules: Sequence[Rule] = RULES,
        sample_rows: int = SAMPLE_ROWS,
    ) -> "Cascade":
        """Profile and order the rules using a random sample of about ``sample_rows`` documents."""
        fraction = min(1.0, sample_rows / max(docs.count(), 1))
        sample = materialize(
            docs.select("text").sample(fraction, seed=0).repartition(1)
        )
        rejection_flags = _apply_to_text(
            lambda text: array(*(rule.rejects(text) for rule in rules))
        )
        outcomes = [row[0] for row in sample.select(rejection_flags).collect()]
        baseline = _time_predicate(sample, lambda text: text.n_words() > 0)
        costs = [
            max(_time_predicate(sample, rule.rejects) - baseline, _MIN_COST * baseline)
            for rule in rules
        ]
        return cls.ordered(rules, costs, outcomes)

    @classmethod
    def ordered(
        cls,
        rules: Sequence[Rule],
        costs: Sequence[float],
        outcomes: Sequence[Sequence[bool]],
    ) -> "Cascade":
        """Greedily order rules by rejections per unit cost, given each sample row's rejection flags.

        Rows rejected by an earlier rule do not count towards later rules. Ties go to the cheaper rule.
        """
        remaining, steps = list(range(len(rules))), []
        while remaining:
            rejection_counts = {
                i: sum(bool(outcome[i]) for outcome in outcomes) for i in remaining
            }
            best = min(
                remaining, key=lambda i: (-rejection_counts[i] / costs[i], costs[i])
            )
            steps.append(
                RuleProfile(
                    rules[best],
                    costs[best],
                    rejection_counts[best] / max(len(outcomes), 1),
                )
            )
            remaining.remove(best)
            outcomes = [outcome for outcome in outcomes if not outcome[best]]
        return cls(tuple(steps))

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the documents that pass every rule."""
        return docs.filter(_apply_to_text(self._first_failed).isNull())

    def explain(self, docs: DataFrame) -> DataFrame:
        """Add a ``rejected_by`` column with the name of the first failed rule, or null if all rules pass."""
        return docs.withColumn("rejected_by", _apply_to_text(self._first_failed))

    def report(self, docs: DataFrame) -> DataFrame:
        """Add five :class:`Text` metrics, ``base_failed`` and ``kept``, overwriting columns with the same names.

        ``base_failed`` flags texts that are too short or too repetitive. These are rejected regardless of the rules.
        """

        def compute_metrics(text: Text) -> Column:
            def build_struct(n_repeat_words: Column) -> Column:
                base_failed = (text.n_words() < MIN_WORDS) | _is_too_repetitive(
                    n_repeat_words, text.n_words()
                )
                extra_rules = Cascade(
                    tuple(step for step in self.steps if step.rule not in BASE_RULES)
                )
                return columns.struct(
                    n_words=text.n_words(),
                    word_chars=text.word_chars(),
                    n_symbols=text.n_symbols(),
                    n_dup_lines=text.n_dup_lines(),
                    n_repeat_words=n_repeat_words,
                    base_failed=base_failed,
                    kept=~base_failed & extra_rules._first_failed(text).isNull(),
                )

            return bind(text.n_repeat_words(), build_struct)

        return rows.with_fields(docs, _apply_to_text(compute_metrics))

    def _first_failed(self, text: Text) -> Column:
        """Return the first failed rule's name, or null. ``coalesce`` short-circuits, so later rules are skipped."""
        failures = (
            when(step.rule.rejects(text), step.rule.name) for step in self.steps
        )
        return coalesce(*failures, lit(None).cast("string"))


def _apply_to_text(func: Callable[[Text], Column]) -> Column:
    """Apply ``func`` to the ``text`` column, splitting it into words only once."""
    text = coalesce("text", lit(""))
    return bind(rows.words(text), lambda words: func(Text(text, words)))


def _time_predicate(sample: DataFrame, predicate: Callable[[Text], Column]) -> float:
    results = sample.select(_apply_to_text(predicate))
    start_time = time.perf_counter()
    results.write.format("noop").mode("overwrite").save()
    return time.perf_counter() - start_time


def _size(items: Column) -> Column:
    return size(items).cast("bigint")


def _count_duplicates(items: Column) -> Column:
    return _size(items) - _size(array_distinct(items))
