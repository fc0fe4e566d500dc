"""Quality ledger against a plain reading of the rules."""

from __future__ import annotations

import re
from collections import Counter

from zonecast.llm import quality_ledger as ledger

SCHEMA = "doc_id long, text string, measures int"


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_and_verdicts(spark):
    phrase = "one two three four five six seven eight nine "
    texts = [
        None,
        "",
        " \t\n",
        "a b c",
        phrase * 3,
        phrase + "x " + phrase,
        "é ü\nß\né ü\n\n",
        "w " * 30,
        "# $ x " * 20,
        " ".join(f"word{i}" for i in range(30_000)),
        " ".join(f"word{i}" for i in range(40)),
    ]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(3, "a b c", 7)]
    got = ledger.quality_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r)[:6] for r in got) == sorted((i, *plain_measures(t)) for i, t, _ in rows)
    for r in got:
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])
    kept = {r["doc_id"] for r in got if r["kept"]}
    assert kept == {9, 10}


def test_ablation_counts_documents_lost_to_one_rule(spark):
    docs = spark.createDataFrame([(1, "a b", 0), (2, "# # # #", 0), (3, " ".join(map(str, range(100, 150))), 0)], SCHEMA)
    found = {r["rule"]: (r["n_failed"], r["n_failed_alone"]) for r in ledger.ablation(ledger.rule_ledger(docs)).collect()}
    assert found["few_words"] == (2, 0)
    assert found["many_symbols"] == (1, 0)
    assert found["short_words"] == (2, 0)


def test_filter_keeps_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(100, 150))), 5), (2, None, 6)], SCHEMA)
    assert [tuple(r) for r in ledger.keep_passing(docs).select("doc_id", "measures").collect()] == [(1, 5)]
    assert ledger.quality_report(docs.limit(0)).count() == 0
