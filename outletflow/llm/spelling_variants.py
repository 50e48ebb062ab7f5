"""Grouping words that differ by one letter, from the rare spelling to the usual one.

Every word gets a terminator and is turned round letter by letter. In each
rotation the letter that an edit may touch stands last, with all else before it
in one order: so words that differ in that letter alone share everything but
the end of their rotations, and a word without the letter is exactly the part they
share. Brought into order, all of them stand side by side as one run, and a run
holds at most one word for each letter of the alphabet and one without. Scanning
the runs finds every pair of near words once, without comparing any others.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outletflow.llm.staging import stage

#: Marks the end of a word in its rotations. No word may hold it.
TERMINATOR = "\n"


def letter_runs(text: Column, least: int = 1) -> Column:
    """The words of a whole text: unbroken runs of ``least`` or more Latin
    letters (and the two signs that Unicode puts among them), with A to Z in
    lower case. Null for a null text."""
    runs = F.regexp_extract_all(text, F.lit(f"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, ascii_uppercase, ascii_lowercase))


def count_words(words: DataFrame, word: str, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and ``n``, its number of rows, for words of ``least_length`` or
    more letters that occur ``least_count`` times or more."""
    return (
        words.where(F.length(word) >= least_length).groupBy(F.col(word).alias("word"))
        .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)
    )


def _rotations(words: DataFrame) -> DataFrame:
    """All rotations as (shared, letter, first, n).

    ``letter`` is the one that stands last and is left out of ``shared``, or
    empty for rotations that leave none out. ``first`` is false if the letter
    before it is the same: a word loses either with the same result, so only the
    first of them counts as a lost letter."""
    cut = F.col("cut")
    word = F.col("word")
    after, before = F.substring(word, cut + 1, F.length(word)), F.substring(word, F.lit(1), cut - 1)
    letter = F.substring(word, cut, F.lit(1))
    skipped = words.where("word <> ''").select("word", "n", F.explode(F.sequence(F.lit(1), F.length(word))).alias("cut")).select(
        F.concat(after, F.lit(TERMINATOR), before).alias("shared"), letter.alias("letter"),
        ((cut == 1) | (F.substring(word, cut - 1, F.lit(1)) != letter)).alias("first"), "n")
    whole = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length(word))).alias("cut")).select(
        F.concat(after, F.lit(TERMINATOR), F.substring(word, F.lit(1), cut)).alias("shared"),
        F.lit("").alias("letter"), F.lit(True).alias("first"), "n")
    return skipped.unionByName(whole)


def _near_words(words: DataFrame) -> DataFrame:
    """A row for each word and run in which it meets others: how many, and the
    most frequent of them as (minus its count, the word)."""
    runs = _rotations(words).groupBy("shared").agg(F.collect_list(F.struct("letter", "first", "n")).alias("run")).where(
        F.size("run") > 1)
    # The word itself is what was before the cut, the letter, and what came after.
    head, tail = F.substring_index("shared", TERMINATOR, -1), F.substring_index("shared", TERMINATOR, 1)
    runs = runs.select(F.transform("run", lambda m: F.struct(
        (-m["n"]).alias("rarity"), F.concat(head, m["letter"], tail).alias("word"), m["letter"].alias("letter"),
        m["first"].alias("first"))).alias("run"))
    one = F.col("one")

    def near(other: Column) -> Column:
        # Two letters in one place, or a letter and none: then it has to be the first of its kind.
        return (other["letter"] != one["letter"]) & (
            ((other["letter"] != "") & (one["letter"] != "")) | (other["first"] & one["first"]))

    found = runs.select("run", F.explode("run").alias("one")).select("one", F.filter("run", near).alias("others"))
    best = F.array_min(F.transform("others", lambda o: F.struct(o["rarity"].alias("rarity"), o["word"].alias("word"))))
    return found.where(F.size("others") > 0).select(
        "one.word", (-one["rarity"]).alias("n"), F.size("others").alias("n_near"), best.alias("best"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for each (word, form): where the chain of forms ends.
    Each pass doubles the steps taken. Counts grow by a factor at each step, so
    chains are as short as the digits of the largest count."""
    reached = stage(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = stage(
            reached.select("word", "root").join(onward, "root", "left")
            .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "spelling-roots")
        if reached.where("moved").limit(1).count() == 0:
            return reached.select("word", "root")


def group_spellings(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Each word of ``words`` (word, n) with the usual spelling it stands for.

    Two words are near if one inserted, deleted or replaced letter turns one into
    the other. ``form`` is a word's most frequent near word (of equal ones the
    first in the order of code points), if it is ``ratio`` times as frequent or
    more, else null; ``form_n`` is its count, ``n_near`` the number of near words.
    ``root`` is where following the forms ends, the word itself if it has none.

    Rows of one word add up, null words are left out, and an empty word is near
    every single letter. An empty table gives no rows; other columns are dropped."""
    counted = stage(words.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("n").alias("n")), "spelling-words")
    near = _near_words(counted)
    alone = counted.select("word", "n", F.lit(0).alias("n_near"), F.lit(None).cast(near.schema["best"].dataType).alias("best"))
    best = F.min("best")
    usual = -best["rarity"] >= ratio * F.max("n")
    forms = stage(
        near.unionByName(alone).groupBy("word").agg(
            F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.when(usual, best["word"]).alias("form"),
            F.when(usual, -best["rarity"]).alias("form_n")),
        "spelling-forms")
    roots = _last_forms(forms.where(F.col("form").isNotNull()))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
