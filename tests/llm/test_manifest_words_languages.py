"""Dataset manifests, spelling variants and languages, against brute force. All texts are made up here."""

import hashlib
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from outletflow.llm import dataset_manifest, language_id, spelling_variants


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(nodes) > 1:
        nodes = [digest(*nodes[k:k + 8]) for k in range(0, len(nodes), 8)]
        out.append(nodes)
    return out


def beside(tree, at):
    """The siblings before and after a leaf's path, from the leaf upwards."""
    out = []
    for level in tree[:-1]:
        start = at - at % 8
        out.append(("".join(level[start:at]), "".join(level[at + 1:start + 8])))
        at //= 8
    return out


def test_a_row_digest_tells_values_apart(spark):
    rows = spark.createDataFrame([(1, "ab", "c"), (1, "a", "bc"), (1, None, "-"), (1, "", "é")], "n long, a string, b string")
    found = [r[0] for r in rows.select(dataset_manifest.row_digest(F.col("n"), F.col("a"), F.col("b"))).collect()]
    assert found == [digest("1:12:ab1:c"), digest("1:11:a2:bc"), digest("1:1-1:-"), digest("1:10:2:é")]


@pytest.mark.parametrize("sizes", [{"x": 1}, {None: 9, "": 1, "b": 65, "é": 8}, {str(k): k % 3 + 1 for k in range(10)}])
def test_every_proof_leads_to_the_root(spark, sizes):
    rows = [(k // 2, lang, f"leaf {lang} {k // 2}", "kept") for lang, n in sizes.items() for k in range(n)]  # ids come twice
    leaves = spark.createDataFrame(rows, "id long, lang string, text string, rank string").withColumn("digest", F.sha2("text", 256))
    proven = dataset_manifest.prove_rows(leaves, "lang", ["id"]).withColumn(
        "folded", dataset_manifest.fold(F.col("digest"), F.col("proof")))
    order = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: levels([digest(t) for _, of, t, _ in rows if of == lang]) for lang in order}
    top = levels([trees[lang][-1][0] for lang in order])
    expected = sorted((str(lang), trees[lang][0][k], trees[lang][-1][0], top[-1][0], beside(trees[lang], k) + beside(top, j))
                      for j, lang in enumerate(order) for k in range(sizes[lang]))
    found = proven.collect()
    assert sorted((str(r.lang), r.digest, r.subroot, r.root, [tuple(step) for step in r.proof]) for r in found) == expected
    assert {r.folded for r in found} == {top[-1][0]} and {r["rank"] for r in found} == {"kept"}


def test_a_manifest_of_nothing_proves_nothing(spark):
    assert dataset_manifest.prove_rows(spark.createDataFrame([], "id long, lang string, digest string"), "lang", ["id"]).count() == 0


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_spellings_match_brute_force(spark):
    rng = random.Random(4)
    counts = {"": 5, "é": 3, "aaaa": 4000, "aaa": 300, "aab": 20, "bab": 2}
    counts |= {"".join(rng.choices("abé", k=rng.randrange(1, 6))): rng.choice([1, 2, 10, 20, 100, 1000]) for _ in range(150)}
    words = spark.createDataFrame([*counts.items(), (None, 7)], "word string, n long")
    forms, near = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if one_edit(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        near[word] = len(others)
        forms[word] = best if best is not None and counts[best] >= 10 * n else None

    def root(word):
        return word if forms[word] is None else root(forms[word])

    found = {tuple(r) for r in spelling_variants.group_spellings(words).collect()}
    assert found == {(w, forms[w], root(w), n, near[w], counts.get(forms[w])) for w, n in counts.items()}
    assert spelling_variants.group_spellings(words.limit(0)).count() == 0


def test_words_are_unbroken_runs_of_letters(spark):
    rows = spark.createDataFrame([("Été d'ÉTÉ x2y—zz",), ("",), (None,)], "text string")
    found = [r[0] for r in rows.select(spelling_variants.letter_runs(F.col("text"))).collect()]
    assert found == [["Été", "d", "ÉtÉ", "x", "y", "zz"], [], None]
    longer = rows.select(F.explode(spelling_variants.letter_runs(F.col("text"), 3)).alias("w"))
    assert [tuple(r) for r in spelling_variants.count_words(longer, "w", 3, 1).orderBy("word").collect()] == [("ÉtÉ", 1), ("Été", 1)]


SYLLABLES = {"xa": ["ka", "lo", "mi", "tu", "ré"], "xb": ["sch", "ung", "ein", "er", "ö"]}


def speak(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 5))) + rng.choice(["", "", ",", "."]) for _ in range(words))


def test_languages_are_told_apart_and_odd_texts_have_none(spark):
    rng = random.Random(9)
    rows = [(speak(rng, lang, 40), lang) for lang in ("xa", "xb") for _ in range(120)]
    rows += [(None, "xa"), ("", "xb"), ("12 ²", "xa"), (speak(rng, "xa", 9), None)]
    models = language_id.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert models.languages == ["xa", "xb"]
    texts = [(speak(rng, lang, 12), lang) for lang in ("xa", "xb") for _ in range(50)]
    texts += [("x" * 50_000, None), (None, "und"), ("", "und"), ("1² 3! \n", "und"), ("SCHUNG Ö", "xb")]
    found = spark.createDataFrame(texts, "text string, lang string").select(
        "lang", language_id.identify(F.col("text"), models).alias("found")).collect()
    assert all(r.lang is None or r.found.lang == r.lang for r in found)
    assert all((r.found.score == 0) == (r.found.lang == "und") and 0 <= r.found.score <= 1 for r in found)
    assert [r.found.alike for r in found if r.lang in (None, "und")] == [False] * 4


def test_word_scores_match_the_formula(spark):
    text = "aba abba bab aab b"
    counts = {5: Counter()}
    for word in text.split():
        padded = f"    {word} "
        counts[5].update(padded[k:k + 5] for k in range(len(word) + 1))
    for k in (4, 3, 2, 1):
        counts[k] = Counter(sequence[1:] for sequence in counts[k + 1])

    def chance(letters):
        """Of the last letter after the others."""
        if not letters:
            return 1 / 4  # a, b, the space after a word, and any other letter
        n = counts[len(letters)]
        after = {s: c for s, c in n.items() if s[:-1] == letters[:-1]}
        if not after:
            return chance(letters[1:])
        once, twice = (sum(c == k for c in n.values()) for k in (1, 2))
        discount = (once + 0.5) / (once + 2 * twice + 1)
        return (max(n[letters] - discount, 0) + discount * len(after) * chance(letters[1:])) / sum(after.values())

    found = language_id._count_sequences(spark.createDataFrame([(text, "x")], "text string, lang string"))
    models = language_id._as_models(language_id._shares(found, 1000).toPandas(), 3)
    for word in ("abba", "b", "bbbb", "acab"):
        expected = -sum(math.log(chance(f"    {word} "[k:k + 5])) for k in range(len(word) + 1))
        assert models._score_words([word.encode()])[0].tolist() == pytest.approx([len(word) + 1, expected], rel=1e-5)
    few = language_id._shares(found, 40).toPandas()
    assert 0 < few["seen"].notna().sum() <= 40


def test_without_labels_no_language_is_learned(spark):
    texts = spark.createDataFrame([("some text", None)], "text string, lang string")
    models = language_id.learn_languages(texts)
    assert texts.select(language_id.identify(F.col("text"), models).alias("f")).first().f.asDict() == {
        "lang": "und", "score": 0.0, "alike": False}
