"""Tests for text metrics (against brute force), quality rules, policies and ablations."""

import random

from steadyfit.llm.quality_rules import (
    RULE_BITS,
    MINIMAL,
    STRICT,
    ablate,
    apply_policy,
    evaluate_quality_rules,
)
from tests.llm.brute_force import compute_text_metrics
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, documents, generate_text

CLEAN_TEXT = generate_text(100, 1)

# Synthetic low-quality texts, each designed to fail exactly one rule.
FAILING_TEXTS = {
    "repeated_phrases": f"{CLEAN_TEXT} {generate_text(20, 1)}",
    "short_words": " ".join(random.Random(0).choices("abcdefghijklmnop", k=80)),
    "long_words": " ".join(word * 9 for word in CLEAN_TEXT.split()),
    "symbols": CLEAN_TEXT.replace(" ", "# ", 11),
    "repeated_lines": "".join(
        f"{generate_text(20, n)}\nmenu\nhome\n" for n in range(5)
    ),
    "few_letters": CLEAN_TEXT.replace(" ", "1234567 "),
    "capitals": CLEAN_TEXT.upper(),
    "bullet_lines": "\n".join(f"- {generate_text(9, n)}" for n in range(9)),
    "trailing_ellipses": f"{CLEAN_TEXT}... ",
    "placeholder_text": f"Lorem ipsum {CLEAN_TEXT}",
    "brief": generate_text(49, 1),
    "overlong": generate_text(100_001, 1),
}


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "é🙂\t", "\n", "\n", "<#>", "\r\n", " "]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(0, 600, 5)]
    texts += [*EDGE_CASE_TEXTS, "a a a a a", "a a a a a a", "a b c d e x a b c d e"]
    for text, row in zip(
        texts,
        collect_sorted(evaluate_quality_rules(documents(spark, texts))),
        strict=True,
    ):
        assert compute_text_metrics(text).items() <= row.items()


def test_each_rule_sets_its_own_bit_and_policies_use_the_bitmask(spark):
    rule_results = (
        evaluate_quality_rules(
            documents(spark, [CLEAN_TEXT, None, *FAILING_TEXTS.values()])
        )
        .drop("text")
        .cache()
    )
    null_text_mask = RULE_BITS["too_few_words"] | RULE_BITS["brief"]
    assert [row["failed_rules"] for row in collect_sorted(rule_results)] == [
        0,
        null_text_mask,
        *map(RULE_BITS.get, FAILING_TEXTS),
    ]
    policy_results = [
        apply_policy(rule_results, MINIMAL),
        apply_policy(rule_results),
        apply_policy(rule_results, STRICT),
    ]
    assert [df.filter("kept").count() for df in policy_results] == [12, 3, 1]

    ablations = {
        (row["policy"], row["rule"]): row[2:] for row in ablate(rule_results).collect()
    }
    assert ablations["strict-1", "brief"] == (1, 2, 1, 49, RULE_BITS["too_few_words"])
    assert ablations["strict-1", "too_few_words"] == (1, 1, 0, 0, RULE_BITS["brief"])
    assert ablations["standard-1", "capitals"] == (3, 1, 1, 100, 0)
    rule_results.unpersist()


def test_query_plan_has_no_python_udfs_or_shuffles(spark, capsys):
    apply_policy(
        evaluate_quality_rules(spark.range(9).selectExpr("string(id) AS text"))
    ).explain()
    plan = capsys.readouterr().out
    assert "Range" in plan and not any(
        node in plan for node in ("Python", "Arrow", "Exchange")
    )
