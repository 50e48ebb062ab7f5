"""Quality votes, site boilerplate and near-duplicate texts. All texts are made up here."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from outletflow.llm import near_text, quality_rules, site_lines

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DOC = "doc_id long, source string, text string, kept string"


def prose(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" + "." * (k % 9 == 8) for k in range(n))


@given(st.text(alphabet="ab# \t\n\x0b\x1c\xa0é|", max_size=60))
def test_measures_match_their_definitions(text):
    words = WORDS.findall(text)
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    found = dict(zip(quality_rules.MEASURES, quality_rules.measure(text)))
    assert found["n_words"] == len(words)
    assert found["word_chars"] == sum(map(len, words))
    assert found["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
    assert found["n_dup_lines"] == len(lines) - len(set(lines))
    assert found["n_repeat_words"] == len(repeated)


def test_votes_find_bad_documents_without_labels(spark):
    rng = random.Random(1)
    good = [(k, "a", prose(rng, 120), "x") for k in range(80)]
    bad = [(100 + k, "a", " ".join(w + "&&&" for w in prose(rng, 120).split()), "x") for k in range(10)]
    bad += [(200 + k, "a", " ".join(w.upper() + "!!" for w in prose(rng, 120).split()), "x") for k in range(10)]
    odd = [(300, None, None, None), (301, "a", "", None), (302, "a", "too short", None)]
    docs = spark.createDataFrame(good + good[:1] + bad + odd, DOC)
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted([0, *range(80)])
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_a_line_is_boilerplate_on_its_own_site_only(spark):
    rows = [(k, "a", f"Menu \nstory {k}\n\n  kept  {k}", "x") for k in range(20)]
    rows += [(100 + k, None, "Menu\n" * (k == 0) + f"tale {k}", "x") for k in range(20)]
    rows += [(200, "a", None, None), (201, "a", "Menu", None), (202, "a", "", None), (202, "a", "", None)]
    docs = spark.createDataFrame(rows, DOC)
    out = site_lines.drop_boilerplate(docs, dropped="n_lines")
    assert out.columns == [*docs.columns, "n_lines"]
    text = {r.doc_id: r.text for r in out.collect()}
    assert out.count() == len(rows)
    assert text[3] == "story 3\n\n  kept  3"
    assert text[100] == "Menu\ntale 0"
    assert (text[200], text[201], text[202]) == (None, "", "")
    assert site_lines.drop_boilerplate(docs.limit(0)).count() == 0


def test_a_text_that_a_site_holds_many_times_is_not_boilerplate(spark):
    rng = random.Random(5)
    lines = [prose(rng, 12, 5000) for _ in range(40)]
    rows = [(k, "a", f"Menu\n{prose(rng, 60, 5000)}\nLegal", "x") for k in range(60)]
    for k in range(30):  # a third of the pages, half of them with a word changed here and there
        copy = [f"new{k} {x}" if k % 2 and rng.random() < 0.05 else x for x in lines]
        rows.append((100 + k, "a", "\n".join(["Menu", *copy, "Legal"]), "x"))
    text = {r.doc_id: r.text for r in site_lines.drop_boilerplate(spark.createDataFrame(rows, DOC)).collect()}
    assert text == {k: "\n".join(t.split("\n")[1:-1]) for k, _, t, _ in rows}


def brute_groups(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text in texts.items():
        words = WORDS.findall((text or "").translate(lower))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicate_groups_equal_brute_force(spark):
    rng = random.Random(2)
    texts = {}
    for _ in range(25):
        words = prose(rng, rng.choice([6, 30, 150, 600]), 5000).split()
        for _ in range(rng.choice([1, 1, 2, 8])):  # chains: each copy changes a little more
            texts[len(texts)] = " ".join(words)
            for _ in range(max(1, len(words) // 40)):
                words[rng.randrange(len(words))] = f"new{rng.random()}"
    texts |= {900: texts[3].upper(), 901: None, 902: "", 903: " \n", 904: "one two", 905: "One  TWO", 906: texts[3]}
    docs = spark.createDataFrame([(i, "a", t, "x") for i, t in texts.items()] + [(906, "a", texts[3], "x")], DOC)
    found = near_text.near_duplicate_groups(docs)
    assert {r.id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_groups(texts)
    left = near_text.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, (_, g) in brute_groups(texts).items() if i == g}


def test_near_duplicates_of_nothing(spark):
    assert near_text.near_duplicate_groups(spark.createDataFrame([], DOC)).count() == 0


@pytest.mark.parametrize("n", [30, 300, 3000])
def test_limits_of_sketches_spare_similar_sets(spark, n):
    from pyspark.sql import functions as F
    import numpy as np

    rng = np.random.default_rng(n)
    a = rng.integers(0, 2**63, n).astype(np.uint64)
    b = np.r_[a[n // 7:], rng.integers(0, 2**63, n // 7).astype(np.uint64)]  # similarity 0.75
    sketches = [near_text.odd_sketch(x, near_text.SET_LONGS).view(np.uint64) for x in (a, b)]
    differ = sum(int(x).bit_count() for x in sketches[0] ^ sketches[1])
    limit = spark.range(1).select(near_text._most_differing(F.lit(2.0 * (n // 7)), 64 * near_text.SET_LONGS)).first()[0]
    assert differ <= limit
