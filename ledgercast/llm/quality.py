"""Quality rules, kept in a ledger: every text is measured once, and each failed rule sets one bit.

Which rules reject a document is a matter of *policy*, a versioned bit mask. Changing the policy, or asking what a
rule contributes to it, reads only the ledger and never the texts again. Only built-in functions are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.frames import let, text_or_empty

REPEAT_WINDOW = 8
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Each rule tells from the measurements whether a text fails. Its place here is its bit, so add new rules at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_few_words": lambda text: text.n_words < 20,
    "repeated_windows": lambda text: 100 * text.n_repeat_words > 30 * text.n_words,
    "symbols": lambda text: 100 * text.n_symbols > 10 * text.n_words,
    "repeated_lines": lambda text: 100 * text.dup_line_chars > 30 * text.n_chars,
    "short_words": lambda text: text.word_chars < 2 * text.n_words,
    "long_words": lambda text: text.word_chars > 12 * text.n_words,
    "few_letters": lambda text: 100 * text.n_letter_words < 70 * text.n_words,
    "shouting": lambda text: 100 * text.n_capital_words > 30 * text.n_words,
    "too_many_words": lambda text: text.n_words > 100_000,
    "bullet_lines": lambda text: 100 * text.n_bullet_lines > 90 * text.n_lines,
    "cut_off_lines": lambda text: 100 * text.n_ellipsis_lines > 30 * text.n_lines,
    "under_fifty_words": lambda text: text.n_words < 50,
}
RULE_BITS = {name: 1 << place for place, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A numbered choice of the rules that reject a document."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def keeps(self, failure_bits: Column) -> Column:
        return failure_bits.bitwiseAND(self.mask) == 0


MINIMAL_POLICY = QualityPolicy(1, ("too_few_words", "repeated_windows"))
STANDARD_POLICY = QualityPolicy(
    2,
    (
        *MINIMAL_POLICY.rules,
        "symbols",
        "repeated_lines",
        "short_words",
        "long_words",
        "few_letters",
        "shouting",
    ),
)
STRICT_POLICY = QualityPolicy(3, tuple(RULES))
POLICIES = (MINIMAL_POLICY, STANDARD_POLICY, STRICT_POLICY)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id``, the measurements and ``failure_bits``. Store it, and apply policies to the stored table.

    Words are separated by blanks and the characters 9 to 13, and lines by line feeds; only lines with a word count.
    A null text measures 0 throughout, and so has too few words. Rows are judged one by one, whatever their id.
    """
    entries = docs.select("doc_id", _quality_metrics_struct().alias("entry"))
    return entries.select("doc_id", "entry.measurements.*", "entry.failure_bits")


def filter_by_quality(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """The documents whose ledger entry ``policy`` accepts, in one pass and without a shuffle."""
    return docs.filter(policy.keeps(_quality_metrics_struct().failure_bits))


def with_verdicts(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``policy_version`` and ``kept`` to a ledger."""
    return ledger.withColumns(
        {
            "policy_version": F.lit(policy.version),
            "kept": policy.keeps(F.col("failure_bits")),
        }
    )


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Per policy version and rule: how many documents fail the rule, and what is kept with and without it.

    The ledger is first summed by bit pattern, of which there are few, and all questions are put to those sums.
    """
    patterns = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    fields = ("policy_version", "mask", "rule", "bit")
    questions = [
        F.struct(
            *(
                F.lit(value).alias(name)
                for name, value in zip(fields, (policy.version, policy.mask, *rule))
            )
        )
        for policy in policies
        for rule in RULE_BITS.items()
    ]
    sums = {
        "docs_failing": ("docs", "(failure_bits & bit) != 0"),
        "docs_kept_with": ("docs", "(failure_bits & (mask | bit)) = 0"),
        "docs_kept_without": ("docs", "(failure_bits & mask & ~bit) = 0"),
        "words_kept_with": ("words", "(failure_bits & (mask | bit)) = 0"),
        "words_kept_without": ("words", "(failure_bits & mask & ~bit) = 0"),
    }
    return (
        patterns.select("*", F.inline(F.array(*questions)))
        .groupBy(
            "policy_version", "rule", F.expr("(mask & bit) != 0").alias("enforced")
        )
        .agg(
            *(
                F.expr(f"sum(if({condition}, {amount}, 0)) AS {name}")
                for name, (amount, condition) in sums.items()
            )
        )
    )


def _quality_metrics_struct() -> Column:
    def entry(measurements: Column) -> Column:
        bits = (
            F.when(fails(measurements), RULE_BITS[name]).otherwise(0)
            for name, fails in RULES.items()
        )
        failure_bits = reduce(lambda left, right: left.bitwiseOR(right), bits).cast(
            "long"
        )
        return F.struct(
            measurements.alias("measurements"), failure_bits.alias("failure_bits")
        )

    all_words = F.regexp_extract_all(text_or_empty(), F.lit(_WORD_PATTERN), 0)
    all_lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    return let(
        let(
            all_words,
            lambda words: let(
                all_lines, lambda lines: _compute_text_stats(words, lines)
            ),
        ),
        entry,
    )


def _compute_text_stats(words: Column, lines: Column) -> Column:
    def count(items: Column, pattern: str) -> Column:
        return F.size(F.filter(items, lambda item: item.rlike(pattern)))

    def characters(items: Column) -> Column:
        return F.length(F.array_join(items, ""))

    measured = {
        "n_chars": F.length(text_or_empty()),
        "n_words": F.size(words),
        "word_chars": characters(words),
        "n_symbols": F.regexp_count(text_or_empty(), F.lit("[#*$%&|<>]")),
        "n_letter_words": count(words, r"\p{L}"),
        "n_capital_words": count(words, r"\A\p{Lu}{2}\P{Ll}*\z"),
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "dup_line_chars": characters(lines) - characters(F.array_distinct(lines)),
        "n_bullet_lines": count(lines, r"\A\s*[-*•]\s"),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
    }
    return F.struct(
        *(value.cast("long").alias(name) for name, value in measured.items())
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """How many words lie in a window that occurs twice or more. Only texts that have one sort their windows."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            return entry.window.isin(
                F.get(ordered, place - 1).window, F.get(ordered, place + 1).window
            )

        return F.sort_array(F.filter(ordered, has_twin).start)

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts,
            lambda start, at: F.least(
                F.get(starts, at + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(windows: Column) -> Column:
        placed = F.transform(
            windows,
            lambda window, start: F.struct(
                window.alias("window"), start.alias("start")
            ),
        )
        in_repeats = let(let(F.sort_array(placed), repeated_starts), covered)
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), in_repeats
        ).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    windows = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )
    return F.when(F.size(words) > REPEAT_WINDOW, let(windows, count)).otherwise(0)
