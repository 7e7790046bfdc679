"""Quality filtering by learned decision lists.

Statistics of each text feed an ordered list of rules. The rules are learned from labelled documents
by sequential covering: each is a conjunction of thresholds, grown to single out low-quality texts,
pruned on rows it did not see, and kept only if it is precise there; the texts it covers are then set
aside. The list becomes one conditional Spark expression over the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import SPACES, bounded_sample, hash_words, utf8, word_table
from tidewater.session import ship_package
from tidewater.sources.lake import load

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = ("symbol_share", "upper_share", "exclamation_share", "digit_share", "dup_line_share", "repeat_share", "distinct_share", "mean_word_chars")
WINDOW = 8
_WORDS = word_table(SPACES, lower=False)


def text_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The counts and shares of each text.

    ``n_dup_lines`` are lines with a word that equal an earlier line; ``n_repeat_words`` are words inside
    eight-word windows that the text holds twice or more. Shares are 0 where there is nothing to count.
    """
    n = len(texts)
    words, begins = hash_words(texts, _WORDS)
    n_words = np.diff(begins)
    owner = np.repeat(np.arange(n), n_words)
    own = words ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    repeated = np.zeros(len(words) + 1, np.int64)
    if len(words) >= WINDOW:
        windows = np.zeros(len(words) - WINDOW + 1, np.uint64)
        for i in range(WINDOW):
            windows = windows * np.uint64(0xD1342543DE82EF95) + own[i : i + len(windows)]
        inner = np.flatnonzero(owner[: len(windows)] == owner[WINDOW - 1 :])
        _, which, times = np.unique(windows[inner], return_inverse=True, return_counts=True)
        at = inner[times[which] > 1]
        np.add.at(repeated, at, 1)
        np.add.at(repeated, at + WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(repeated[:-1]) > 0)])
    n_repeat = covered[begins[1:]] - covered[begins[:-1]]
    _, once = np.unique(own, return_index=True)
    distinct = np.bincount(owner[once], minlength=n)

    chars = np.array([np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]).reshape(n, 256)
    lines = [[x for x in t.split(b"\n") if x.strip(SPACES)] for t in texts]
    n_lines = np.array([len(x) for x in lines], np.int64)
    word_chars = chars.sum(1) - chars[:, 0x80:0xC0].sum(1) - chars[:, list(SPACES)].sum(1)
    n_symbols = chars[:, list(b"#*$%&|<>")].sum(1)
    n_dup = n_lines - np.array([len(set(x)) for x in lines], np.int64)

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return part / np.maximum(whole, 1)

    upper = chars[:, 65:91].sum(1)
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols, "n_dup_lines": n_dup, "n_repeat_words": n_repeat,
        "symbol_share": share(n_symbols, word_chars), "upper_share": share(upper, upper + chars[:, 97:123].sum(1)),
        "exclamation_share": share(chars[:, 33], word_chars), "digit_share": share(chars[:, 48:58].sum(1), word_chars),
        "dup_line_share": share(n_dup, n_lines), "repeat_share": share(n_repeat, n_words), "distinct_share": share(distinct, n_words),
        "mean_word_chars": share(word_chars, n_words),
    }


def statistics(text: Column | str) -> Column:
    """A struct of ``COUNTS`` (long) and ``SHARES`` (double) for a text column; a null text has no words."""

    @F.arrow_udf(f"struct<{', '.join([f'{c}: bigint' for c in COUNTS] + [f'{c}: double' for c in SHARES])}>")
    def run(texts: pa.Array) -> pa.Array:
        parts, rows, size = [], [], 0
        for t in utf8(texts):
            rows.append(t)
            size += len(t)
            if size > 1 << 21:
                parts.append(text_statistics(rows))
                rows, size = [], 0
        parts.append(text_statistics(rows))
        columns = [pa.array(np.concatenate([p[c] for p in parts]), pa.int64() if c in COUNTS else pa.float64()) for c in COUNTS + SHARES]
        return pa.StructArray.from_arrays(columns, COUNTS + SHARES)

    return run(text)


@dataclass(frozen=True)
class Condition:
    """``name >= value`` if ``above``, else ``name <= value``."""

    name: str
    above: bool
    value: float

    def holds(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return x[self.name] >= self.value if self.above else x[self.name] <= self.value

    def column(self, stats: str) -> Column:
        c = F.col(f"{stats}.{self.name}")
        return c >= self.value if self.above else c <= self.value


def _covers(rule: list[Condition], x: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([c.holds(x) for c in rule])


def _grow(x: dict[str, np.ndarray], bad: np.ndarray, steps: int = 64) -> list[Condition]:
    """Add the condition of largest information gain until only bad rows are covered or none gains."""
    rule, inside = [], np.ones(len(bad), bool)
    while not bad[inside].all():
        p, n = bad[inside].sum(), inside.sum()
        best, gain = None, 1e-9
        for name, values in x.items():
            for value in np.unique(np.quantile(values[inside], np.linspace(0, 1, steps), method="nearest")):
                for above in (True, False):
                    c = Condition(name, above, float(value))
                    hit = c.holds(x) & inside
                    p1, n1 = bad[hit].sum(), hit.sum()
                    if p1 and (g := p1 * (np.log2(p1 / n1) - np.log2(p / n))) > gain:
                        best, gain = c, g
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(x)
    return rule


def learn_rules(x: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.9, min_covered: int = 5) -> list[list[Condition]]:
    """An ordered list of rules for ``bad`` rows of the feature columns ``x``; empty if nothing precise is found.

    Two thirds of the rows grow rules, the rest prune and judge them: a rule is cut back to the prefix
    that serves best there, and learning ends at the first rule below ``min_precision``.
    """
    rules: list[list[Condition]] = []
    judge = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), bool)
    while (bad & left & ~judge).sum() >= min_covered:
        grow, prune = left & ~judge, left & judge
        rule = _grow({k: v[grow] for k, v in x.items()}, bad[grow])
        held_x, held = {k: v[prune] for k, v in x.items()}, bad[prune]

        def worth(r: list[Condition]) -> tuple[float, int]:
            hit = _covers(r, held_x)
            return (2 * held[hit].sum() - hit.sum()) / max(hit.sum(), 1), -len(r)

        if not rule:
            break
        rule = max((rule[:i] for i in range(1, len(rule) + 1)), key=worth)
        hit = _covers(rule, held_x)
        if hit.sum() < min_covered / 2 or held[hit].mean() < min_precision:
            break
        rules.append(rule)
        left &= ~_covers(rule, x)
    return rules


def first_rule(rules: list[list[Condition]], stats: str) -> Column:
    """The number (from 1) of the first rule that covers a row's statistics, else null: one conditional expression."""
    verdict = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        covered = F.lit(True)
        for c in rule:
            covered = covered & c.column(stats)
        verdict = F.when(covered, F.lit(i)).otherwise(verdict)
    return verdict


def learn_from_labels(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> list[list[Condition]]:
    """Rules from at most ``most`` labelled documents (``labels``: doc_id, quality 0 or 1; other values are ignored)."""
    known = bounded_sample(labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality"), "doc_id", most)
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", "quality", statistics("text").alias("s"))
    found = rows.select("doc_id", "quality", *[F.col(f"s.{c}").alias(c) for c in ("n_words", *SHARES)]).toPandas().sort_values(["doc_id", "quality"])
    return learn_rules({c: found[c].to_numpy(float) for c in ("n_words", *SHARES)}, found["quality"].to_numpy() == 0)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a struct ``quality``: the statistics, ``base_failed``, ``rule`` (which learned rule rejects the text) and ``kept``.

    A text fails the base checks with fewer than 20 words or over 30 % of its words in repeated
    windows. Null and empty texts have no words and fail. All rows and columns are kept.
    """
    ship_package(docs.sparkSession)
    rules = learn_from_labels(docs, labels)
    judged = docs.withColumn("quality", statistics("text"))
    failed = (F.col("quality.n_words") < 20) | (100 * F.col("quality.n_repeat_words") > 30 * F.col("quality.n_words"))
    rule = first_rule(rules, "quality")
    return judged.withColumn("quality", F.struct("quality.*", failed.alias("base_failed"), rule.alias("rule"), (~failed & rule.isNull()).alias("kept")))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its word and line statistics, whether the base checks fail, the learned rule that rejects it, and whether it is kept."""
    judged = judge_quality(load(spark, root, "documents").select("doc_id", "text"), load(spark, root, "labels"))
    return judged.select("doc_id", *[f"quality.{c}" for c in (*COUNTS, "base_failed", "kept", "rule")])
