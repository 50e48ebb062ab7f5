"""Near-duplicate documents by MinHash and odd sketches.

A document is the set of its distinct runs of five words. MinHash samples of
the set are cut into bands, and documents that agree on a whole band become
candidates. All samples are also folded into an odd sketch: a bitmap in which
each sample flips one bit. The bits in which two sketches differ tell how many
samples differ, most precisely where documents are alike, and so weed out
candidates before any text is read. A second odd sketch folds in the whole set,
which tells more of short documents and nothing of very long ones. What is left
is confirmed on full sets.

Copies never become all their pairs:

* documents with equal sets are one from the start;
* in a band's bucket, each document is compared with one centre only. Buckets
  have different centres, so a large group is soon connected even if many of
  its documents aren't similar enough to any one of them;
* what that leaves unconnected is compared with the rest of its bucket. Two
  documents of one bucket that are linked are so always found: either both are
  connected to the centre, or one of them isn't and meets all others.
"""

from __future__ import annotations

from functools import cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from outletflow.llm.staging import stage
from outletflow.operators.components import label_components

SHINGLE_WORDS = 5
#: Two documents are linked at this share of common shingles, in hundredths.
SIMILARITY = 75
#: At a similarity of 0.75, one pair in 10,000 shares no band.
BANDS, BAND_ROWS = 34, 5
#: Numbers of 64 bits in the sketch of the samples and in that of the set.
SAMPLE_LONGS, SET_LONGS = 8, 16
#: Candidates go on unless a sketch is this many standard errors off what the
#: similarity asked for would give.
ERRORS = 4.5

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a whole text, with A-Z in
    lower case. A text of fewer words is one shingle; one without words has none."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs = _mixed(runs + codes[k:len(codes) - size + k + 1])
    return np.unique(runs)


@cache
def _multipliers() -> np.ndarray:
    return np.random.default_rng(9).integers(1, 2**63, BANDS * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def min_hashes(found: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the hash functions."""
    low = np.full(BANDS * BAND_ROWS, np.uint64(2**64 - 1))
    for start in range(0, len(found), 1024):  # long texts in parts that stay in the cache
        np.minimum(low, np.multiply.outer(_multipliers(), found[start:start + 1024]).min(axis=1), out=low)
    return low


def odd_sketch(values: np.ndarray, longs: int) -> np.ndarray:
    """A bitmap of ``longs`` 64-bit numbers (a power of 2) that has a bit set if
    an odd number of the values falls on it."""
    bits = 64 * longs
    at = (_mixed(values) >> np.uint64(65 - bits.bit_length())).astype(np.int64)
    return np.packbits((np.bincount(at, minlength=bits) & 1).astype(np.uint8)).view(np.int64)


_OF_SAMPLES = [f"s{k}" for k in range(SAMPLE_LONGS)]
_OF_SET = [f"w{k}" for k in range(SET_LONGS)]
_SKETCH = ["n", *_OF_SAMPLES, *_OF_SET]


@F.pandas_udf(T.StructType().add("n", "long").add("set_a", "long").add("set_b", "long")
              .add("bands", T.ArrayType(T.LongType())).add("sketch", T.ArrayType(T.LongType())))
def _signatures(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        found = shingles(text)
        if not len(found):
            rows.append((0, None, None, None, None))
            continue
        samples = min_hashes(found)
        bands = np.arange(BANDS, dtype=np.uint64)
        for row in samples.reshape(BANDS, BAND_ROWS).T:
            bands = _mixed(bands + row)
        # Two sums over the set stand for the set itself.
        a, b = (int(x.sum().astype(np.int64)) for x in (_mixed(found), _mixed(found ^ np.uint64(0x5DEECE66D))))
        functions = np.arange(len(samples), dtype=np.uint64)  # equal samples of two functions aren't one
        sketch = np.r_[odd_sketch(samples + functions, SAMPLE_LONGS), odd_sketch(found, SET_LONGS)]
        rows.append((len(found), a, b, bands.view(np.int64), sketch))
    frame = pd.DataFrame(rows, columns=["n", "set_a", "set_b", "bands", "sketch"])
    return frame.astype({"set_a": "Int64", "set_b": "Int64"})


@F.pandas_udf(T.BooleanType())
def _linked(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether full sets are similar enough. Rows of one document often come in
    a row, so its set is kept for the next."""
    out, last, left = [], None, None
    for x, y in zip(a, b):
        if left is None or x != last:
            last, left = x, shingles(x)
        right = shingles(y)
        common = len(np.intersect1d(left, right, assume_unique=True))
        out.append(100 * common >= SIMILARITY * (len(left) + len(right) - common))
    return pd.Series(out, dtype=bool)


def _differing(a: str, b: str, sketch: list[str]) -> Column:
    return reduce(Column.__add__, [F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in sketch])


def _most_differing(flips: Column, bits: int) -> Column:
    """The most bits in which two sketches differ, but for rare chance, if up to
    ``flips`` values are in one of them only. Near half of the bits, more
    values change nothing, and so no limit excludes anything there."""
    kept = F.exp(-4 * flips / bits)
    variance = bits / 4 * (1 - kept) - flips * kept
    return bits / 2 * (1 - F.exp(-2 * flips / bits)) + ERRORS * F.sqrt(F.greatest(variance, F.lit(0.0))) + 1


def _plausible(a: str, b: str) -> Column:
    """Whether two documents may be similar enough, by both sketches."""
    samples, least = BANDS * BAND_ROWS, SIMILARITY / 100
    most_unequal = samples * (1 - least) + ERRORS * (samples * least * (1 - least)) ** 0.5
    # Of sets with n and m values, (n + m) (1 - s) / (1 + s) values are in one only at similarity s.
    in_one = (F.col(f"{a}.n") + F.col(f"{b}.n")) * ((1 - least) / (1 + least))
    return (_differing(a, b, _OF_SAMPLES) <= _most_differing(F.lit(2 * most_unequal), 64 * SAMPLE_LONGS)) & (
        _differing(a, b, _OF_SET) <= _most_differing(in_one, 64 * SET_LONGS))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough. ``texts``: id, text."""
    with_b = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    with_both = with_b.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return with_both.where(_linked("text_a", "text_b")).select(F.col("a").alias("src"), F.col("b").alias("dst"))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each distinct non-null key (an integer): ``id``, ``n_shingles`` and
    ``component_id``, the smallest id that links lead to, itself included.

    Texts that are null, empty or white space have no shingles and link with
    nothing. Where a key comes with several texts, the one with the smallest
    hash counts."""
    rows = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text")).where("id is not null")
    signed = rows.select("id", F.xxhash64("text").alias("h"), _signatures("text").alias("x")).select("id", "h", "x.*")
    signed = stage(signed.groupBy("id").agg(F.min(F.struct("h", "n", "set_a", "set_b", "bands", "sketch")).alias("x"))
                   .select("id", "x.*"), "near-signatures")
    sets = signed.select("id", "n", "set_a", "set_b")
    first = signed.where("n > 0").groupBy("set_a", "set_b").agg(
        F.min("id").alias("first"), F.min("n").alias("n"), F.min("bands").alias("bands"),
        F.min("sketch").alias("sketch"))
    first = stage(first.select("set_a", "set_b", "first", "bands", "n", *[
        F.col("sketch")[k].alias(s) for k, s in enumerate(_SKETCH[1:])]), "near-sets")
    sketches = first.select(F.col("first").alias("id"), *_SKETCH)

    banded = first.select(F.col("first").alias("id"), F.explode("bands").alias("band"))
    # Bands are random numbers, so this order of ids differs from bucket to bucket.
    order = F.col("id").bitwiseXOR(F.col("band"))
    shared = banded.groupBy("band").agg(F.min(order).alias("first"), F.max(order).alias("last")).where("first != last")
    members = stage(banded.join(shared, "band").select(
        "band", "id", F.col("first").bitwiseXOR(F.col("band")).alias("centre")), "near-buckets")

    def likely(pairs: DataFrame) -> DataFrame:
        return (pairs.join(sketches.alias("x"), F.col("a") == F.col("x.id"))
                .join(sketches.alias("y"), F.col("b") == F.col("y.id"))
                .where(_plausible("x", "y")).select("a", "b"))

    to_centre = stage(likely(members.where("id != centre").select(
        F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()), "near-candidates")
    # Texts of documents that share a bucket; few documents do.
    texts = stage(rows.join(members.select("id").distinct(), "id").groupBy("id").agg(
        F.min_by("text", F.xxhash64("text")).alias("text")),
                  "near-texts")
    links = stage(_confirmed(to_centre, texts), "near-links")

    nodes = members.select(F.col("id").alias("node")).distinct()
    roots = stage(label_components(nodes, links), "near-roots")
    rooted = members.join(roots.select(F.col("node").alias("id"), "root"), "id").join(
        roots.select(F.col("node").alias("centre"), F.col("root").alias("centre_root")), "centre")
    rooted = stage(rooted.join(sketches.join(first.select(F.col("first").alias("id"), "bands"), "id"), "id").select(
        "band", "id", "root", "centre_root", "bands", *_SKETCH), "near-rooted")
    apart = rooted.where("root != centre_root")
    # Each pair once: in the first bucket that both share, and from one side.
    once = (F.col("y.root") == F.col("y.centre_root")) | (F.col("x.id") < F.col("y.id"))
    first_shared = F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.band")
    more = (
        apart.alias("x").join(rooted.alias("y"), (F.col("x.band") == F.col("y.band"))
                              & (F.col("x.root") != F.col("y.root")) & once & _plausible("x", "y") & first_shared)
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
    )
    more_links = stage(_confirmed(more, texts), "near-more-links")
    if not more_links.isEmpty():
        # The roots stand for what is connected already.
        joined = more_links.join(roots.select(F.col("node").alias("src"), F.col("root").alias("a")), "src").join(
            roots.select(F.col("node").alias("dst"), F.col("root").alias("b")), "dst")
        tops = label_components(roots.select(F.col("root").alias("node")).distinct(),
                                joined.select(F.col("a").alias("src"), F.col("b").alias("dst")))
        roots = roots.withColumnRenamed("root", "top").join(
            tops.select(F.col("node").alias("top"), "root"), "top").select("node", "root")

    of_set = first.select("set_a", "set_b", F.col("first").alias("node")).join(roots, "node", "left").select(
        "set_a", "set_b", F.coalesce("root", "node").alias("component_id"))
    return sets.join(of_set, ["set_a", "set_b"], "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest
    key. Rows that repeat it, documents without words and rows without a key
    stay too."""
    gone = near_duplicate_groups(docs, key, text).where("id != component_id").select(F.col("id").alias("_near_id"))
    return docs.join(gone, F.col(f"`{key}`") == F.col("_near_id"), "left_anti")
