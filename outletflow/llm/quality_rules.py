"""Quality of documents by weak supervision.

Simple rules look at measures of the whole text, and each votes good, bad or
not at all. No document carries a label: expectation-maximisation finds from
the votes alone how often each rule is right about good and about bad
documents, and turns a document's votes into the probability that it is good.
One rule that errs is then outvoted, where a filter that every document must
pass would lose the document.

Only the counts of distinct vote patterns (at most three to the number of
rules) reach the driver, however many documents there are.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What counts as white space everywhere in this package: space, \t \n \v \f \r.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
#: Visible ASCII characters that few ordinary words hold: none of prose, numbers or addresses.
MARKS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum() and chr(b) not in ".,'\"()@+-:/")
SENTENCE_ENDS = (b".", b"!", b"?", "。".encode(), "…".encode())

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
            "n_repeat_words", "n_upper_words", "n_sentences", "n_marks")


def repeated_words(words: list, window: int = 3) -> int:
    """Words that lie in a run of ``window`` words found twice or more in the
    list, the first occurrence included."""
    if len(words) <= window:
        return 0
    codes: dict = {}
    runs = ids = np.fromiter(map(codes.setdefault, words, itertools.count()), np.int64, len(words))
    for k in range(1, window):
        # The run so far gets a number below len(words), so the next product can't overflow.
        runs = np.unique(runs[:-1] * len(words) + ids[k:], return_inverse=True)[1]
    found = np.flatnonzero(np.bincount(runs)[runs] > 1)
    inside = np.zeros(len(words), bool)
    for k in range(window):
        inside[found + k] = True
    return int(inside.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The values of MEASURES for one whole text; None counts as empty."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip(WHITE_SPACE)]
    spaces = len(raw) - len(raw.translate(None, WHITE_SPACE))
    return (
        len(words),
        len(text or "") - spaces,
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
        sum(map(str.isupper, (text or "").split())),
        sum(word.endswith(SENTENCE_ENDS) for word in words),
        len(raw) - len(raw.translate(None, MARKS)),
    )


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def _measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(list(map(measure, texts)), columns=list(MEASURES), dtype="int64")


def text_measures(text: Column) -> Column:
    """A struct of MEASURES for each text; all zero for a null or empty one."""
    return _measures(text)


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``bad`` holds, else good where ``good`` holds, else
    abstains. Both are SQL conditions over MEASURES."""

    name: str
    bad: str
    good: str

    def vote(self, measures: str) -> Column:
        """1, -1 or 0 from the struct column ``measures``."""
        def condition(text: str) -> Column:
            for name in MEASURES:
                text = text.replace(f"{{{name}}}", f"`{measures}`.{name}")
            return F.expr(text)
        return F.when(condition(self.bad), -1).when(condition(self.good), 1).otherwise(0)


RULES = (
    Rule("symbols", "10 * {n_symbols} > {n_words}", "{n_words} >= 20 and 100 * {n_symbols} <= {n_words}"),
    Rule("marks among letters", "100 * {n_marks} > 8 * {word_chars}",
         "{n_words} >= 20 and 100 * {n_marks} <= 3 * {word_chars}"),
    Rule("repeated runs", "10 * {n_repeat_words} > 4 * {n_words}",
         "{n_words} >= 20 and 20 * {n_repeat_words} <= {n_words}"),
    Rule("repeated lines", "{n_lines} >= 5 and 10 * {n_dup_lines} > 3 * {n_lines}",
         "{n_lines} >= 5 and {n_dup_lines} = 0"),
    Rule("capitals", "10 * {n_upper_words} > 3 * {n_words}",
         "{n_words} >= 20 and 10 * {n_upper_words} <= {n_words}"),
    Rule("sentences", "{n_words} > 60 * ({n_sentences} + 1)",
         "{n_words} >= 20 and {n_words} <= 40 * {n_sentences} and {n_words} > 2 * {n_sentences}"),
)


@dataclass(frozen=True)
class VoteModel:
    """``prior``: share of good documents. ``good[j]``: how often rule j, when
    it votes on a good document, votes good; ``bad[j]``: likewise for bad."""

    prior: float
    good: tuple[float, ...]
    bad: tuple[float, ...]

    def weights(self) -> tuple[float, list[tuple[float, float]]]:
        """The log odds of being good before any vote, and for each rule what
        a good and a bad vote add to them."""
        return math.log(self.prior / (1 - self.prior)), [
            (math.log(g / (1 - b)), math.log((1 - g) / b)) for g, b in zip(self.good, self.bad)]


def fit_votes(patterns: dict[tuple[int, ...], int], n_rules: int, rounds: int = 500) -> VoteModel:
    """Expectation-maximisation over vote patterns and how many documents have
    each. Rules are written to spare good documents and to name one fault each:
    so a rule starts as right about 99 of 100 good documents and half of the bad
    ones, with 4 of 5 documents good. These 100 documents stay counted, which
    keeps rates off 0 and 1 and the classes from changing places. Without
    patterns the start values are returned."""
    votes = np.array(list(patterns), float).reshape(len(patterns), n_rules)
    counts = np.array(list(patterns.values()), float)
    prior, good, bad = 0.8, np.full(n_rules, 0.99), np.full(n_rules, 0.5)
    for _ in range(rounds):
        odds = np.log(prior / (1 - prior)) + (votes > 0) @ np.log(good / (1 - bad)) + (
            votes < 0) @ np.log((1 - good) / bad)
        p = 1 / (1 + np.exp(-odds))
        as_good, as_bad = counts * p, counts * (1 - p)
        before = np.r_[prior, good, bad]
        prior = (as_good.sum() + 80) / (counts.sum() + 100)
        good = (as_good @ (votes > 0) + 99) / (as_good @ (votes != 0) + 100)
        bad = (as_bad @ (votes < 0) + 50) / (as_bad @ (votes != 0) + 100)
        if np.abs(np.r_[prior, good, bad] - before).max() < 1e-9:
            break
    return VoteModel(float(prior), tuple(map(float, good)), tuple(map(float, bad)))


def learn_rules(measured: DataFrame, measures: str, rules: tuple[Rule, ...] = RULES) -> VoteModel:
    """The model of ``rules`` for all rows of ``measured``, whose column
    ``measures`` holds text_measures."""
    votes = [rule.vote(measures).alias(f"v{j}") for j, rule in enumerate(rules)]
    rows = measured.select(*votes).groupBy(*[f"v{j}" for j in range(len(rules))]).count().collect()
    return fit_votes({tuple(row)[:-1]: row[-1] for row in rows}, len(rules))


def good_probability(model: VoteModel, measures: str, rules: tuple[Rule, ...] = RULES) -> Column:
    """Posterior probability that a document is good, from its votes."""
    start, weights = model.weights()
    odds = F.lit(start)
    for rule, (if_good, if_bad) in zip(rules, weights):
        vote = rule.vote(measures)
        odds = odds + F.when(vote > 0, if_good).when(vote < 0, if_bad).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def base_failed(measures: str) -> Column:
    """Texts too short or too repetitive to judge: under 50 words, or more than
    half of them in repeated runs of three."""
    m = F.col(f"`{measures}`")
    return (m.n_words < 50) | (100 * m.n_repeat_words > 50 * m.n_words)


def keep_good(docs: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that pass the base and are good with a probability
    of ``least`` or more. Columns stay as they are; null and empty texts go;
    repeated rows are judged alike."""
    m = "_text_measures"
    measured = docs.withColumn(m, text_measures(F.col(f"`{text}`")))
    model = learn_rules(measured, m)
    return measured.where(~base_failed(m) & (good_probability(model, m) >= least)).drop(m)
