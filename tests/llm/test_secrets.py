"""Test secret scanning against Python regex matching. All credentials are fake."""

import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from pricetide.llm.secrets import (
    GENERIC_RULES,
    RULES,
    BlobLedger,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import (
    documents,
    extra_columns_preserved,
    make_edge_case_rows,
    with_extra_columns,
)
from tests.support import capture_executed_plans, rows

HEX = "0123456789abcdef" * 2
FRAGMENTS = [
    *(
        "token",
        "API_key",
        "Passwd",
        "paſſword",
        ": ",
        " = ",
        "='",
        '"',
        " ",
        "\n",
        "é\U0001f642",
    ),
    *("short", "long-enough", "AKIA", "AKIA" + "X" * 15, "X", HEX[:23], HEX),
    " ghp_" + "x" * 36,
    " sk_live_" + "x" * 16,
    " xoxb-" + "x" * 10,
    " AIza" + "x" * 35,
    " Bearer " + "x" * 20,
    " eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    " db://user:made-up@host",
    "-----BEGIN TEST PRIVATE KEY-----\nxxxx\n-----END TEST PRIVATE KEY-----",
]
REFERENCE_PATTERNS = {"access": (r"AKIA[A-Z0-9]+", 20), "hex": (r"[0-9a-f]+", 24)}


def brute_force_secrets(text):
    findings = []
    for precedence, rule in enumerate(RULES, start=1):
        pattern, min_length = REFERENCE_PATTERNS.get(
            rule.kind, (rule.pattern, rule.min_length)
        )
        spans = (
            match.span(rule.group)
            for match in re.finditer(pattern, text or "", re.ASCII)
        )
        findings += [
            (start, precedence, end, rule.kind)
            for start, end in spans
            if end - start >= min_length
        ]
    return tuple(sorted(findings))


@pytest.fixture
def ledger(spark, tmp_path):
    return BlobLedger(spark, str(tmp_path / "ledger"))


def test_findings_match_brute_force_without_python_udfs(spark, ledger):
    rng = random.Random(14)
    texts = [
        "".join(rng.choices(FRAGMENTS[: rng.choice([13, 99])], k=25))
        for _ in range(400)
    ]
    texts += [
        "token: token: long-enough",
        f"é {HEX} " * 20_000,
        *[f"secret={HEX}"] * 200,
    ]
    corpus = [*enumerate(texts), *make_edge_case_rows()]
    results = []
    docs_df = with_extra_columns(
        documents(spark, corpus), ["blob", "rule_versions", "findings"]
    )
    plans = capture_executed_plans(
        spark, lambda: results.append(find_secrets(docs_df, ledger).toArrow())
    )
    assert not re.search("EvalPython|InPandas|InArrow|ExistingRDD", "".join(plans))

    actual = [
        (row["doc_id"], tuple(tuple(finding.values()) for finding in row["findings"]))
        for row in results[0].to_pylist()
    ]
    assert Counter(actual) == Counter(
        (doc_id, brute_force_secrets(text)) for doc_id, text in corpus
    )
    assert {kind for _, findings in actual for *_, kind in findings} == {
        rule.kind for rule in RULES
    }
    assert extra_columns_preserved(results[0], ["blob", "rule_versions"])


def test_only_new_blobs_and_changed_rules_are_scanned(spark, ledger):
    def run_scan(rules, texts):
        scan_ledger = BlobLedger(spark, ledger.folder, rules)
        findings_df = find_secrets(documents(spark, enumerate(texts)), scan_ledger)
        kinds_per_doc = [
            kinds for _, kinds in rows(findings_df.select("doc_id", "findings.kind"))
        ]
        return kinds_per_doc, sum(
            len(row.rule_versions) for row in scan_ledger.entries().collect()
        )

    initial_texts, (assign_rule, *other_rules) = [
        "token=sixsix",
        "clean",
        "token=sixsix",
        HEX,
    ], GENERIC_RULES
    assert run_scan(GENERIC_RULES, initial_texts) == (
        [["assign"], [], ["assign"], ["hex"]],
        3 * 3,
    )
    assert run_scan(GENERIC_RULES, [HEX, "token=four"]) == ([["hex"], []], 4 * 3)
    assert run_scan(
        [replace(assign_rule, min_length=7), *other_rules], initial_texts
    ) == ([[], [], [], ["hex"]], 4 * 3 + 3)
    assert run_scan(GENERIC_RULES, initial_texts[:1]) == ([["assign"]], 4 * 3 + 3)


def test_redacts_each_secret_once_and_preserves_other_text(spark, ledger):
    corpus = [
        (1, f'é token = "{HEX}" or {HEX}'),
        (2, "clean"),
        (3, None),
        (4, f"{HEX} " * 20_000),
    ]
    assert rows(redact_secrets(documents(spark, corpus), ledger, "*")) == [
        (1, 'é token = "*" or *'),
        *corpus[1:3],
        (4, "* " * 20_000),
    ]


def test_empty_input_returns_no_rows(spark, ledger):
    assert not find_secrets(documents(spark, []), ledger).collect()
