"""Rule-based quality filtering: metrics are computed once per text, and policies are bitmasks.

The metrics table takes a few dozen bytes per document. Once it is stored, new policies and rule
ablations can be evaluated without rereading the texts. Only built-in Spark expressions are used,
and no text is shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.llm.corpus import doc_id, let, text

WINDOW_WORDS = 5

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Failure condition for each rule. A rule's position determines its bit, so this is append-only.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "shouting": "100 * n_capitals > 50 * n_letters",
}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules. Raises ValueError for an unknown rule."""
        return sum(1 << list(RULES).index(rule) for rule in set(self.rules))

    def failures(self) -> Column:
        """Return ``failure_bits`` masked to this policy's rules."""
        return F.col("failure_bits").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        """Return whether a metrics row passes all of this policy's rules."""
        return self.failures() == 0


# Length and repetition only. Published versions are immutable; add a new one instead.
BASE_POLICY = QualityPolicy("v1", ("too_few_words", "repeated_windows"))
PROSE_POLICY = QualityPolicy(
    "v2",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "shouting",
    ),
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, metrics over its full text and ``failure_bits``.

    Words are delimited by ASCII whitespace, and blank lines are not counted. ``n_repeat_words``
    counts the words covered by 5-grams that occur more than once. A null or empty text has 0 for
    every metric and fails ``too_few_words``. Rows are processed independently, so duplicate rows
    and null ids pass through; other columns are ignored.
    """
    return _evaluate_rules(docs.select(doc_id(), text()), "doc_id")


def apply_policy(metrics: DataFrame, policy: QualityPolicy = PROSE_POLICY) -> DataFrame:
    """Add the policy's ``kept`` flag and ``policy_version`` to a metrics table."""
    return metrics.withColumns(
        {"kept": policy.keeps(), "policy_version": F.lit(policy.version)}
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Other columns may have any name."""
    evaluated = _evaluate_rules(docs.select(F.struct("*").alias("row"), text()), "row")
    return evaluated.filter(policy.keeps()).select("row.*")


def compute_rule_ablations(
    metrics: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Compute the effect of removing each policy rule, using only the metrics table.

    ``failed`` counts the documents that fail the ``rule``. ``regained`` and ``regained_words``
    count the additional documents and words kept without it. ``fails_with`` is a bitmask of the
    policy's other rules that any of the failing documents also fail. Empty input gives no rows.
    """
    failure_counts = metrics.groupBy(policy.failures().alias("bits")).agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = (
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(QualityPolicy(rule, (rule,)).mask).alias("bit"),
        )
        for rule in policy.rules
    )
    bits, bit = F.col("bits"), F.col("bit")
    fails_rule = bits.bitwiseAND(bit) != 0
    is_only_failure = bits == bit
    return (
        failure_counts.select("*", F.inline(F.array(*rules)))
        .groupBy("rule")
        .agg(
            F.sum(F.when(fails_rule, F.col("documents")).otherwise(0)).alias("failed"),
            F.sum(F.when(is_only_failure, F.col("documents")).otherwise(0)).alias(
                "regained"
            ),
            F.sum(F.when(is_only_failure, F.col("words")).otherwise(0)).alias(
                "regained_words"
            ),
            F.bit_or(F.when(fails_rule, bits.bitwiseXOR(bit)).otherwise(0)).alias(
                "fails_with"
            ),
        )
    )


def _evaluate_rules(texts: DataFrame, passthrough_col: str) -> DataFrame:
    # Use a generator (inline) so that Spark does not recompute the metrics at each reference.
    words = F.array(F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0))
    metrics = texts.select(passthrough_col, F.inline(F.transform(words, _measure_text)))
    bits = (
        F.when(F.expr(cond), 1 << i).otherwise(0)
        for i, cond in enumerate(RULES.values())
    )
    return metrics.withColumn("failure_bits", sum(bits).cast("bigint"))


def _measure_text(words: Column) -> Column:
    def count_chars(pattern: str) -> Column:
        return F.length(
            F.array_join(F.regexp_extract_all("text", F.lit(f"{pattern}+"), 0), "")
        )

    def build_metrics(lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_letters": count_chars(r"[\p{L}\p{M}]"),
            "n_capitals": count_chars(r"\p{Lu}"),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(
        F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN)),
        build_metrics,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to make duplicates adjacent."""
    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1))
    all_ngrams = F.transform(starts, lambda start: _ngram_at(words, start))

    def find_dup_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, i: Column) -> Column:
            before = F.get(sorted_ngrams, i - 1)
            after = F.get(sorted_ngrams, i + 1)
            return (ngram["window"] == before["window"]) | (
                ngram["window"] == after["window"]
            )

        return F.sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        word_counts = F.transform(
            dup_starts,
            lambda pos, i: F.least(F.get(dup_starts, i + 1) - pos, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x)

    def count_repeats(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda x, i: F.struct(x.alias("window"), i.alias("start"))
        )
        repeat_count = let(
            let(F.sort_array(indexed), find_dup_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), repeat_count
        ).otherwise(0)

    return F.when(
        F.size(words) > WINDOW_WORDS, let(all_ngrams, count_repeats)
    ).otherwise(0)


def _ngram_at(words: Column, start: Column) -> Column:
    return F.concat_ws(
        " ", *(F.element_at(words, start + i) for i in range(WINDOW_WORDS))
    )
