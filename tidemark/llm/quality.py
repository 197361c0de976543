"""Quality rules: text statistics and a learned, ordered list of threshold rules.

Rules are found by sequential covering: a conjunction of thresholds is grown on one
part of the labelled texts to pick out poor ones, pruned on the other part, and kept
while it is precise there; the texts it covers are set aside and the next rule is
grown on the rest.  The list becomes one ordered Spark conditional expression, so
texts are judged without leaving the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"

# What the rules may test; each is a ratio or mean, so that it doesn't follow a text's length.
FEATURES = {
    "chars_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "marks_per_char": "n_marks / word_chars",
    "capitals_per_char": "n_capitals / word_chars",
    "repeat_share": "n_repeat_words / n_words",
    "dup_lines_per_word": "n_dup_lines / n_words",
    "distinct_share": "n_distinct_words / n_words",
}


def with_statistics(docs: DataFrame, text: str = "text", into: str = "stats") -> DataFrame:
    """``docs`` with a struct column ``into`` of counts over the whole text.

    ``n_words``; ``word_chars``: code points in words; ``n_symbols``: characters of
    ``#*$%&|<>``; ``n_marks``: neither letter nor digit, in words; ``n_capitals``;
    ``n_distinct_words``; ``n_dup_lines``: lines with a word that equal an earlier line;
    ``n_repeat_words``: words inside five-word windows that occur twice or more in the
    text.  All are 0 for a null or empty text.  A column named ``into`` is replaced.
    """
    left = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(SPACES))
    words = F.when(left == "", F.array().cast("array<string>")).otherwise(F.split(left, SPACE))
    out = docs.drop(into).withColumn("_words", words)
    out = out.withColumns({"_joined": F.array_join("_words", ""), "_n": F.size("_words")})
    five = lambda i: F.xxhash64(*[F.col("_words")[i + k] for k in range(5)])
    out = out.withColumn(
        "_windows", F.when(F.col("_n") >= 5, F.transform(F.sequence(F.lit(0), F.col("_n") - 5), five)).otherwise(F.array().cast("array<bigint>"))
    )
    sorted_windows = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    out = out.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), sorted_windows))
    twice = F.filter("_sorted", lambda w, j: (w.h == F.get("_sorted", j - 1).h) | (w.h == F.get("_sorted", j + 1).h))
    twice = F.when(F.col("_sorted").isNotNull(), F.sort_array(F.transform(twice, lambda w: w.i)))
    out = out.withColumn("_twice", twice)
    # Each window adds the words up to the next repeated window's start, five at most.
    covered = F.aggregate(
        F.transform("_twice", lambda i, j: F.least(F.lit(5), F.coalesce(F.get("_twice", j + 1) - i, F.lit(5)))), F.lit(0), lambda a, b: a + b
    )
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    out = out.withColumn("_lines", lines)
    without = lambda pattern: F.length("_joined") - F.length(F.regexp_replace("_joined", pattern, ""))
    counts = {
        "n_words": F.col("_n"),
        "word_chars": F.length("_joined"),
        "n_symbols": without(r"[#*$%&|<>]+"),
        "n_marks": F.length(F.regexp_replace("_joined", r"[\p{L}\p{N}]+", "")),
        "n_capitals": without(r"\p{Lu}+"),
        "n_distinct_words": F.size(F.array_distinct("_words")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
    }
    # The condition always holds.  As a row's number isn't deterministic, Spark computes the counts
    # once for a row and doesn't copy all of the above into every later filter or expression.
    out = out.withColumn(into, F.when(F.monotonically_increasing_id() >= 0, F.struct(*[v.cast("long").alias(k) for k, v in counts.items()])))
    return out.drop("_words", "_joined", "_n", "_windows", "_sorted", "_twice", "_lines")


def base_failed(stats: str = "stats") -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated windows."""
    s = F.col(stats)
    return (s.n_words < 10) | (100 * s.n_repeat_words > 20 * s.n_words)


def _feature(name: str, stats: str) -> Column:
    over, under = (F.col(stats)[x] for x in FEATURES[name].split(" / "))
    return F.when(under > 0, over / under).otherwise(F.lit(0.0))


@dataclass(frozen=True)
class Rule:
    """Reject texts that meet every (feature, at least or below, threshold)."""

    tests: tuple[tuple[str, bool, float], ...]

    def covers(self, table: dict[str, np.ndarray]) -> np.ndarray:
        out = np.ones(len(next(iter(table.values()))), bool)
        for name, least, x in self.tests:
            out &= (table[name] >= x) == least
        return out

    def condition(self, stats: str = "stats") -> Column:
        out = F.lit(True)
        for name, least, x in self.tests:
            out &= (_feature(name, stats) >= x) if least else (_feature(name, stats) < x)
        return out

    def __str__(self) -> str:
        return " and ".join(f"{n} {'>=' if least else '<'} {x:.4g}" for n, least, x in self.tests)


def _grow(table: dict[str, np.ndarray], poor: np.ndarray, cuts: int, most_tests: int) -> Rule:
    """Add the test with the largest information gain until no good text is covered."""
    tests: tuple = ()
    inside = np.ones(len(poor), bool)
    while len(tests) < most_tests and (inside & ~poor).any():
        p, n = (inside & poor).sum(), (inside & ~poor).sum()
        best, chosen = 0.0, None
        for name, x in table.items():
            for cut in np.unique(np.quantile(x[inside], np.linspace(0, 1, cuts + 2)[1:-1])):
                for least in (True, False):
                    now = inside & ((x >= cut) == least)
                    q, m = (now & poor).sum(), (now & ~poor).sum()
                    gain = q * (np.log2(q / (q + m)) - np.log2(p / (p + n))) if q else 0.0
                    if gain > best + 1e-9:
                        best, chosen = gain, (name, least, float(cut))
        if chosen is None:
            break
        tests += (chosen,)
        inside = Rule(tests).covers(table)
    return Rule(tests)


def learn_rules(table: dict[str, np.ndarray], poor: np.ndarray, precision: float = 0.97, least: int = 5, most_rules: int = 12, most_tests: int = 3, cuts: int = 40, seed: int = 0) -> list[Rule]:
    """Sequential covering over feature columns ``table`` and labels ``poor``.

    A rule stays if, on the third of the rows that it wasn't grown on, it covers at
    least ``least`` rows of which a share of ``precision`` or more are poor.  Without
    poor or good rows there is no rule.
    """
    rules: list[Rule] = []
    check = np.random.default_rng(seed).random(len(poor)) < 1 / 3
    left = np.ones(len(poor), bool)
    part = lambda rows: {k: v[rows] for k, v in table.items()}
    while len(rules) < most_rules and (left & ~check & poor).any() and (left & ~check & ~poor).any():
        rule = _grow(part(left & ~check), poor[left & ~check], cuts, most_tests)
        held, truth = part(left & check), poor[left & check]

        def worth(r: Rule) -> float:
            c = r.covers(held)
            return ((c & truth).sum() - (c & ~truth).sum()) / max(1, c.sum()) if r.tests else -1.0

        while len(rule.tests) > 1 and worth(shorter := Rule(rule.tests[:-1])) >= worth(rule):
            rule = shorter
        covered = rule.covers(held)
        if not rule.tests or covered.sum() < least or (covered & truth).sum() < precision * covered.sum():
            break
        rules.append(rule)
        left &= ~rule.covers(table)
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, id_column: str = "doc_id", text: str = "text", quality: str = "quality", **options) -> list[Rule]:
    """Learn rejection rules from texts labelled 1 (good) or 0 (poor).

    About ``most_rows`` labelled documents, drawn by a hash of their id, are used; only
    their statistics reach the driver.  Rows with a null id or label are left out, and
    of several labels for one document the lowest counts.  Without labels there are no rules.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(quality).alias("quality")).dropna()
    share = min(1.0, most_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20))).groupBy("id").agg(F.min("quality").alias("quality"))
    # At most twice the documented number of ids, so a broadcast stays under a megabyte.
    sample = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).join(F.broadcast(known.limit(2 * most_rows)), "id")
    stats = with_statistics(sample).where(~base_failed())
    rows = stats.select("quality", *[_feature(k, "stats").alias(k) for k in FEATURES]).limit(4 * most_rows).collect()
    if not rows:
        return []
    rows.sort()
    values = np.array(rows, float)
    return learn_rules({k: values[:, i + 1] for i, k in enumerate(FEATURES)}, values[:, 0] == 0, **options)


def rule_number(rules: list[Rule], stats: str = "stats") -> Column:
    """The first rule that rejects the text, from 1; null if none does."""
    out = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(rule.condition(stats), i).otherwise(out)
    return out


def judge(docs: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """``docs`` with ``stats``, ``base_failed``, ``rule`` (that rejects it, or null) and ``kept``.

    Columns of these names are replaced; all rows stay.
    """
    out = with_statistics(docs.drop("base_failed", "rule", "kept"), text)
    out = out.withColumns({"base_failed": base_failed(), "rule": rule_number(rules)})
    return out.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
