"""Source mix, token ids and packing. All rows are made up here."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from outletflow.llm import sequence_packing, source_mix
from outletflow.llm.token_words import WordEncoder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOC = "doc_id long, source string, text string, target string"


@given(st.dictionaries(st.integers(0, 9), st.tuples(st.integers(0, 1000), st.integers(1, 5)), min_size=1))
def test_water_filling_shares_all_below_the_caps(sources):
    sizes = {s: size for s, (size, _) in sources.items()}
    weights = {s: weight for s, (_, weight) in sources.items()}
    targets = source_mix.water_fill(sizes, weights, sum(sizes.values()), 3)
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(targets[s] <= 3 * sizes[s] + 1e-6 for s in sizes)
    open_units = {round(targets[s] / weights[s], 6) for s in sizes if targets[s] < 3 * sizes[s] - 1e-6}
    assert len(open_units) <= 1  # what isn't capped is shared by weight


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rng = random.Random(3)
    rows = [(k, rng.choice(["a", "b", "c", None]), "w " * rng.randrange(80), "x") for k in range(600)]
    rows += [(1000, "a", None, None), (1001, "a", "", None), (5, "b", "w w", "x")]
    docs = spark.createDataFrame(rows, DOC)
    mixed = source_mix.mixed_documents(docs, (5, 2, 1))
    assert mixed.columns == docs.columns
    taken, sizes = Counter(), Counter()
    for _, source, text, _ in rows:
        sizes[source] += len((text or "").split())
    found = mixed.collect()
    for r in found:
        taken[r.source] += len((r.text or "").split())
    targets = source_mix.water_fill(
        dict(sizes), source_mix.cycled_weights(list(sizes), (5, 2, 1)), sum(sizes.values()), 3)
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.01)
    assert max(Counter((r.doc_id, r.source, r.text) for r in found).values()) <= 3
    assert Counter(source_mix.mixed_documents(docs.repartition(5), (5, 2, 1)).collect()) == Counter(found)
    assert source_mix.mixed_documents(docs.limit(0), (5, 2, 1)).count() == 0


def test_ids_by_word_equal_ids_of_whole_texts():
    encoder = WordEncoder(VOCABULARY)
    texts = ["It's a test, isn't it?! (123) e.g. l'été,ok", "ΑΣ ΟΔΟΣ. İstanbul e\u0301a \u0301 b", "a\xa0b c\x85d\x1ce",
             "<|endoftext|>x", "", " \n", "ŒÆ ª²µ ÀÉÎ naïve--word", "word " * 50]
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [code.ids for code in whole]


@settings(max_examples=40, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(0, 30), max_size=20))
def test_plan_holds_every_piece_once(counts):
    held = Counter()
    used = 0
    for lengths, times in sequence_packing.plan_sequences(counts, 64):
        assert sum(lengths) <= 64
        used += times
        for n in lengths:
            held[n] += times
    assert held == Counter({n: c for n, c in counts.items() if c})
    # A sequence is more than half full, but for one.
    assert used <= 2 * sum(n * c for n, c in counts.items()) / 64 + 1


@pytest.mark.parametrize("counts, fewest", [
    ({648: 3000, 700: 3000, 1300: 3000}, 4000),  # 1300 + 700, and 648 three times
    ({700: 6000, 648: 3000, 1300: 3000, 748: 3000}, 6000),  # these and the next fill every sequence
    ({1100: 2000, 500: 2000, 448: 2000, 900: 4000, 248: 2000}, 4000),
    ({1025: 500, 1023: 500}, 500),
])
def test_few_dominant_lengths_take_as_few_sequences_as_possible(counts, fewest):
    used = sum(times for _, times in sequence_packing.plan_sequences(counts, 2048))
    assert fewest <= used <= 1.005 * fewest


def test_pieces_lie_in_sequences_without_gaps(spark):
    rng = random.Random(4)
    texts = {k: " ".join(f"{rng.choice('abcdef')}x" for _ in range(rng.choice([0, 1, 9, 70, 200]))) for k in range(300)}
    rows = [(k, "a", t, "x") for k, t in texts.items()] + [(500, None, None, None), (1, "a", texts[1], "x")]
    pieces = sequence_packing.token_pieces(spark.createDataFrame(rows, DOC), VOCABULARY, tokens=128).cache()
    packed = sequence_packing.pack_pieces(pieces, [F.col("doc_id"), F.col("piece"), F.crc32("ids")], tokens=128).collect()
    encoder = WordEncoder(VOCABULARY).tokenizer
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed:
        assert (r.start, r.length, len(r.ids)) == (128 * r.piece, r.length, 4 * r.length)
        by_document[r.doc_id].append((r.piece, bytes(r.ids)))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for k, text in texts.items():
        ids = np.frombuffer(b"".join(ids for _, ids in sorted(by_document[k])), "<u4").tolist()
        assert ids == (encoder.encode(text, add_special_tokens=False).ids + [0]) * (1 + (k == 1)) or k == 1
    assert [ids for _, ids in by_document[500]] == [b"\0\0\0\0"]
    for places in by_sequence.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 128
    # No plan can use fewer: all tokens have to fit, and no two pieces of over half a sequence do.
    fewest = max(sum(r.length for r in packed) / 128, sum(r.length > 64 for r in packed))
    assert len(by_sequence) <= 1.02 * fewest + 1
    assert sequence_packing.pack_pieces(pieces.limit(0), [F.col("doc_id")], tokens=128).count() == 0
