"""Document quality rules kept as a bitmask ledger.

Every rule is evaluated once per document. The ledger stores what was measured
and one bit per failed rule, so a policy (a named set of rules) is applied
later by a bitwise AND, and the effect of adding or dropping a rule is counted
from the stored bits without reading any text again.

Everything here is built-in column functions: one scan, no shuffle, and no
Python in the tasks. Null text counts as a text without words; such documents
fail ``few_words``. Repeated rows are judged alike, one ledger row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm.columns import bind

WINDOW = 8
SPACES = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]+"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

# One bit per rule, in this order. Ratios are compared as whole numbers.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
}

BASE_RULES = ("few_words", "repeated_windows")

# Policies are never edited, only added, so that a stored decision can be repeated.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE_RULES,
    "2025-01": (*BASE_RULES, "many_symbols"),
    "2025-06": tuple(RULES),
}
CURRENT_POLICY = "2025-06"


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    order = list(RULES)
    return sum(1 << order.index(r) for r in rules)


def _window_hashes(hashes: Column) -> Column:
    """One hash for every run of ``WINDOW`` (eight) words: pairs, then pairs of pairs, then both halves."""

    def joined(step: int):
        return lambda h: F.zip_with(
            F.slice(h, 1, F.size(h) - step), F.slice(h, step + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)
        )

    return bind(bind(bind(hashes, joined(1)), joined(2)), joined(4))


def _covered(windows: Column) -> Column:
    """Words covered by the windows whose hash occurs at least twice.

    Sorted with their positions, equal hashes are neighbours. The union of the
    repeated windows is the sum of the steps between their starts, each at most
    one window long.
    """
    pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = bind(
        pairs,
        lambda p: F.filter(
            p, lambda x, k: F.coalesce((x["h"] == F.get(p, k - 1)["h"]) | (x["h"] == F.get(p, k + 1)["h"]), F.lit(False))
        ),
    )
    return F.aggregate(
        F.array_sort(F.transform(repeated, lambda x: x["i"])),
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(i - acc["last"], F.lit(WINDOW))).alias("n"), i.alias("last")),
        lambda acc: acc["n"],
    )


def repeated_window_words(words: Column) -> Column:
    """Words inside any run of ``WINDOW`` words that occurs at least twice in the array.

    Most texts have no such run, which the number of distinct hashes shows
    without sorting anything.
    """
    windows = _window_hashes(F.transform(words, lambda x: F.xxhash64(x)))
    counted = bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(_covered(h)))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(counted)


def text_measures(text: Column) -> Column:
    """A struct of what the rules need to know about a text; see ``MEASURES``."""
    body = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(body, SPACES), "")
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    of_words = bind(
        words,
        lambda w: F.struct(
            F.size(w).alias("n"),
            F.length(F.array_join(w, "")).alias("chars"),
            repeated_window_words(w).alias("repeated"),
        ),
    )
    of_lines = bind(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    n_symbols = F.octet_length(body) - F.octet_length(F.regexp_replace(body, SYMBOLS, ""))
    return bind(
        F.struct(of_words.alias("w"), of_lines.alias("l"), n_symbols.alias("s")),
        lambda m: F.struct(
            m["w"]["n"].cast("long").alias("n_words"),
            m["w"]["chars"].cast("long").alias("word_chars"),
            m["s"].cast("long").alias("n_symbols"),
            m["l"]["n"].cast("long").alias("n_lines"),
            (m["l"]["n"] - m["l"]["distinct"]).cast("long").alias("n_dup_lines"),
            m["w"]["repeated"].cast("long").alias("n_repeat_words"),
        ),
    )


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus the struct ``measures`` and the long ``failed_rules``.

    Bit *i* of ``failed_rules`` is set when rule *i* of ``RULES`` failed. Other
    columns of ``docs`` pass through, whatever their names; a column already
    called ``measures`` or ``failed_rules`` is replaced.
    """
    measured = docs.withColumn("measures", text_measures(F.col(text)))
    bits = F.lit(0).cast("long")
    for i, rule in enumerate(RULES.values()):
        condition = rule
        for name in MEASURES:
            condition = condition.replace(name, f"measures.{name}")
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(1 << i)).otherwise(0).cast("long"))
    return measured.withColumn("failed_rules", bits).drop(text)


def passes(policy: str = CURRENT_POLICY, failed: str = "failed_rules") -> Column:
    """Whether a ledger row passes every rule of a policy."""
    return F.col(failed).bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of a policy: documents it fails, and documents only it fails.

    The second number is what the corpus would gain if the rule were dropped.
    Rows are first counted by their bit pattern, at most one per combination.
    """
    rules = POLICIES[policy]
    patterns = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask(rules))).alias("bits")).count()
    names = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).alias("bit")) for r in rules])
    per_rule = patterns.select("bits", "count", F.inline(names))
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return per_rule.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count"))), F.lit(0)).alias("n_failed_alone"),
    )


def quality_report(docs: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """One row per document: measures, base verdict, verdict of the policy, and the rule bits."""
    return rule_ledger(docs.select("doc_id", "text")).select(
        "doc_id",
        *[F.col(f"measures.{m}") for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~passes("base")).alias("base_failed"),
        (passes("base") & passes(policy)).alias("kept"),
        "failed_rules",
    )


def keep_passing(docs: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """The documents that pass a policy, with their own columns."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    return rule_ledger(rows).where(passes(policy)).select("row.*")
