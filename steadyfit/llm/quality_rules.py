"""Evaluate text quality rules using only built-in Spark functions.

Each text is scanned once to compute metrics and a bitmask of failed rules. A policy is a mask over
those bits, so stored results can be used to apply any policy version and measure each rule's
impact without rereading the text.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steadyfit.functions.naming import alias_columns
from steadyfit.llm.frames import WORD_PATTERN, let, null_to_empty, with_struct_fields

REPEAT_WORDS = 5

# Failure condition for each rule. Position determines a rule's bit, so append new rules at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "capitals": "100 * n_capitals > 60 * n_letters",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "placeholder_text": "has_placeholder",
    "brief": "n_words < 50",
    "overlong": "n_words > 100000",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


class Policy(NamedTuple):
    """A versioned quality filter that keeps documents passing all of its rules."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """Bitmask of the rules in this policy."""
        return sum(RULE_BITS[name] for name in set(self.rules))

    def keeps(self) -> Column:
        """Return a predicate on `failed_rules` that is true for rows passing this policy."""
        return F.col("failed_rules").bitwiseAND(self.mask) == 0


MINIMAL = Policy("minimal-1", ("too_few_words", "repeated_phrases"))
STANDARD = Policy(
    "standard-1",
    (
        *MINIMAL.rules,
        *(
            "short_words",
            "long_words",
            "symbols",
            "repeated_lines",
            "few_letters",
            "capitals",
        ),
        *("bullet_lines", "trailing_ellipses", "placeholder_text"),
    ),
)
STRICT = Policy("strict-1", (*STANDARD.rules, "brief", "overlong"))


def evaluate_quality_rules(docs: DataFrame) -> DataFrame:
    """Add quality metrics for each document's full text and a `failed_rules` bitmask.

    Words are split on ASCII whitespace, and lines without words are ignored. `word_chars` counts
    code points in words, `n_dup_lines` counts lines that duplicate an earlier one, and
    `n_repeat_words` counts words covered by a repeated 5-gram. Null or blank text has 0 for every
    count and fails only the minimum word count rules.
    """
    text = null_to_empty("text")
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Most characters are a-z or whitespace; strip them so character class checks scan far less text.
    residual_chars = F.regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "")
    parts = F.struct(
        *alias_columns({"words": words, "lines": lines, "unplain": residual_chars})
    )
    metrics = let(
        parts,
        lambda part: _compute_text_metrics(text, part.words, part.lines, part.unplain),
    )
    bitmask_sql = " | ".join(
        f"if({condition}, {RULE_BITS[name]}L, 0L)" for name, condition in RULES.items()
    )
    return with_struct_fields(docs, metrics).withColumn(
        "failed_rules", F.expr(bitmask_sql)
    )


def apply_policy(rule_results: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add a `kept` flag and the `policy` version used to compute it."""
    return rule_results.withColumns(
        {"kept": policy.keeps(), "policy": F.lit(policy.version)}
    )


def ablate(
    rule_results: DataFrame, policies: Sequence[Policy] = (MINIMAL, STANDARD, STRICT)
) -> DataFrame:
    """Measure the effect of removing each rule, returning one row per `policy` and `rule`.

    `n_kept` counts documents that pass the policy and `n_failing` those that fail the rule.
    `n_regained` counts those that fail only this rule within the policy, and `words_regained` is
    their total word count. `fails_with` is a bitmask of all other rules that failed together with
    this one on any document. Empty input returns no rows.
    """
    count_aggs = {"n": "count(*)", "words": "sum(n_words)"}
    counts_by_mask = rule_results.groupBy("failed_rules").agg(
        *alias_columns(count_aggs)
    )
    policy_rules = [
        F.struct(*map(F.lit, (policy.version, policy.mask, rule, RULE_BITS[rule])))
        for policy in policies
        for rule in policy.rules
    ]
    ablation_aggs = {
        "n_kept": "sum(if(failed_rules & mask = 0, n, 0))",
        "n_failing": "sum(if(failed_rules & bit != 0, n, 0))",
        "n_regained": "sum(if(failed_rules & mask = bit, n, 0))",
        "words_regained": "sum(if(failed_rules & mask = bit, words, 0))",
        "fails_with": "bit_or(if(failed_rules & bit != 0, failed_rules ^ bit, 0))",
    }
    exploded = counts_by_mask.select(
        "*", F.inline(F.array(*policy_rules)).alias("policy", "mask", "rule", "bit")
    )
    return exploded.groupBy("policy", "rule").agg(*alias_columns(ablation_aggs))


def _compute_text_metrics(
    text: Column, words: Column, lines: Column, residual_chars: Column
) -> Column:
    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(residual_chars, f"[^{char_class}]+", ""))

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    def ends_in_ellipsis(line: Column) -> Column:
        trimmed = F.rtrim(line, F.lit(" \t\r"))
        return trimmed.endswith("...") | trimmed.endswith("…")

    word_chars = F.length(F.array_join(words, ""))
    counts = {
        "n_words": F.size(words),
        "word_chars": word_chars,
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_letters": word_chars - F.length(residual_chars) + count_chars(r"\p{L}\p{M}"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": F.size(F.filter(lines, ends_in_ellipsis)),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        (text.contains("Lorem ipsum") | text.contains("lorem ipsum")).alias(
            "has_placeholder"
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated 5-grams, sorting the n-grams to make duplicates adjacent.

    If all n-gram hashes are distinct there are no duplicates, so the sort is skipped.
    """

    def get_ngram_words(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WORDS)]

    def build_ngram(ngram_hash: Column, start: Column) -> Column:
        phrase = F.concat_ws(" ", *get_ngram_words(start))
        return F.struct(
            *alias_columns({"hash": ngram_hash, "phrase": phrase, "start": start})
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            previous = F.get(ngrams, i - 1)
            following = F.get(ngrams, i + 1)
            return (ngram["phrase"] == previous["phrase"]) | (
                ngram["phrase"] == following["phrase"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WORDS)),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda total, n: total + n)

    def count_from_hashes(hashes: Column) -> Column:
        n_covered = let(
            let(F.sort_array(F.transform(hashes, build_ngram)), find_duplicate_starts),
            count_covered_words,
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), n_covered
        ).otherwise(0)

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WORDS)
    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram_words(start)))
    return F.when(
        F.size(words) > REPEAT_WORDS, let(hashes, count_from_hashes)
    ).otherwise(0)
