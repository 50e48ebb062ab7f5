"""Near-duplicate vectors and chats. All rows, turns included, are made up here."""

import os

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from outletflow.llm import chat_format, near_vectors

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
VECTOR = "vec_id long, embedding array<float>, label int, kind string"


def made_up_vectors(rng, groups, size):
    rows = []
    for _ in range(groups):
        centre = rng.normal(size=16)
        for _ in range(size):
            rows.append((centre + 0.1 * rng.normal(size=16) * rng.random()).astype("float32").tolist())
    return rows


def brute(rows):
    links, group = {i: 0 for i, *_ in rows}, {i: i for i, *_ in rows}
    usable = {i: np.array(v, float) for i, v, label, _ in rows
              if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    labels = {i: label for i, _, label, _ in rows}
    for a, u in usable.items():
        for b, v in usable.items():
            if a < b and labels[a] == labels[b] and len(u) == len(v) and (
                    u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= 0.98):
                links[a] += 1
                links[b] += 1
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (links[i], group[i]) for i in links}


def test_vector_links_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(6)
    vectors = made_up_vectors(rng, 30, 6) + made_up_vectors(rng, 1, 60)
    rows = [(k, v, k % 2, "x") for k, v in enumerate(vectors)]
    rows += [(1000, vectors[0], 0, "x"), (1001, [2 * x for x in vectors[0]], 0, None), (1002, None, 0, "x"),
             (1003, [0.0] * 16, 0, "x"), (1004, [float("nan")] * 16, 0, "x"), (1005, [None] * 16, 0, "x"),
             (1006, vectors[0], None, "x"), (1007, vectors[0][:3], 0, "x"), (1008, [], 0, "x")]
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 40)  # several blocks
    found = near_vectors.near_vector_groups(spark.createDataFrame(rows, VECTOR))
    assert {r.id: (r.n_links, r.component_id) for r in found.collect()} == brute(rows)


def test_recall_with_several_shards(spark, monkeypatch):
    rng = np.random.default_rng(7)
    rows = [(k, v, 1, "x") for k, v in enumerate(made_up_vectors(rng, 300, 5))]
    vectors = spark.createDataFrame(rows, VECTOR)
    monkeypatch.setattr(near_vectors, "SHARD_VECTORS", 200)
    found = near_vectors.near_vector_groups(vectors).cache()
    assert 0.9 <= near_vectors.audit_recall(vectors, found) <= 1
    assert near_vectors.near_vector_groups(vectors.limit(0)).count() == 0


def test_few_pairs_meet_in_every_label(spark):
    rng = np.random.default_rng(9)
    sizes = {1: 6000, 2: 3000, 3: 40}
    rows = [(k, rng.normal(size=16).tolist(), label, "x") for label, n in sizes.items() for k in range(label * 10_000, label * 10_000 + n)]
    points = near_vectors._points(spark.createDataFrame(rows, VECTOR), "vec_id", "embedding", "label")
    shards = near_vectors._with_shards(points).groupBy("kind", "shard").count().collect()
    for label, n in sizes.items():
        met = sum(r["count"] ** 2 for r in shards if r.kind == f"{label}/16")
        assert met <= max(3 * near_vectors.SHARD_VECTORS * 2 * n, n * n)
    assert {r.kind for r in shards} == {"1/16", "2/16", "3/16"}


@pytest.mark.parametrize("groups, size, others", [(2, 100, 0), (3, 300, 0), (3, 300, 90)])
def test_search_reaches_every_large_group(groups, size, others):
    rng = np.random.default_rng(8)
    # All members of a group are about as far from each other, so none prunes another.
    centres = near_vectors.unit_rows(list(rng.normal(size=(groups, 256)))).repeat(size, axis=0)
    rows = near_vectors.unit_rows([*(centres + 0.0075 * rng.normal(size=centres.shape)), *rng.normal(size=(others, 256))])
    chosen = near_vectors.pruned_neighbours(rows)
    lists = [set(found[found >= 0].tolist()) for found in chosen]
    for k, found in enumerate(chosen):
        for other in found[found >= 0]:
            lists[other].add(k)
    links = np.full((len(rows), max(map(len, lists))), -1)
    for row, found in zip(links, lists):
        row[:len(found)] = sorted(found)
    found, _ = near_vectors.range_search(rows, rows, links)
    assert len(found) >= 0.99 * (rows @ rows.T >= near_vectors.LEAST_COSINE).sum()


@given(st.text(alphabet="\\#: ATasintx</ur>\n", max_size=40) | st.lists(
    st.sampled_from(["\\", "### Assistant:", "</turn>", " ", "### Role:", "x", "\\\\"])).map("".join))
def test_escaping_is_reversible_and_hides_control_strings(text):
    escaped = chat_format.escape(text)
    assert chat_format.unescape(escaped) == text
    for mark in chat_format.CONTROLS:
        bare = escaped.split(mark.strip())
        assert all(part.endswith("\\") for part in bare[:-1])


def test_chats_read_back_from_their_ids(spark):
    turns = [(1, 1, "assistant", "Fine </turn> \\### User: ok"), (1, 0, "user", "How\nare you? é"), (1, 2, "tool", "{}"),
             (1, 3, "assistant", None), (1, 4, "assistant", "bye"), (2, 0, None, "### Role: x"), (2, 0, None, "### Role: x"),
             (None, None, "user", "")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chats = chat_format.format_chats(rows, VOCABULARY).select("*", chat_format.read_chats(
        VOCABULARY, F.col("ids"), F.col("loss")).alias("x")).select("*", "x.*").collect()
    found = {r.conv_id: r for r in chats}
    assert [tuple(t) for t in found[1].turns] == [
        ("user", "How\nare you? é"), ("assistant", "Fine </turn> \\### User: ok"), ("tool", "{}"), ("assistant", ""),
        ("assistant", "bye")]
    assert found[1].learned == "Fine </turn> \\### User: okbye"
    assert len(found[1].ids) == len(found[1].loss)
    assert found[1].formatted.startswith("### User: How\nare you? é </turn>\n### Assistant: Fine \\</turn> \\\\### User: ok")
    assert [tuple(t) for t in found[2].turns] == [("", "### Role: x")] * 2
    assert [tuple(t) for t in found[None].turns] == [("user", "")]
    assert chat_format.chat_digests(rows.limit(0), VOCABULARY).count() == 0


@pytest.mark.parametrize("text", [" " * 3_000_000 + "x", "a" + "\n" * 1_000_000, "\t \n" * 400_000 + r"\### User: "])
def test_white_space_of_any_length_is_read_back(text):
    encoder = chat_format.ChatEncoder(VOCABULARY)
    ids, _ = encoder.assemble([("user", text), (text, "x")], "user")
    assert encoder.read(ids.tolist()) == [("user", text), (text, "x")]
