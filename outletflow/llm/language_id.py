"""Which language a text is in, by how well models of its letters foretell it.

Each language has an interpolated Kneser-Ney model: the chance of a letter after
the four before it falls back, by a share of its own, on the chance after three,
and so on. Only the longest sequences count by how often they occur; a shorter one
counts by how many different letters come before it, so one frequent word doesn't
make its letters likely everywhere.

Spark counts the letter sequences of all labelled texts. What goes to the workers is
two numbers for each sequence and language, in arrays sorted by the sequences' hashes. A text gets the language
with the lowest cross-entropy for each letter. Part of the labelled texts is kept
from the counts and tells how sure such a choice is, and beyond which
cross-entropy a text is unlike its language.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from outletflow.llm.staging import stage

#: Letters in the longest sequence, the foretold one included.
ORDER = 5
#: Most sequences sent to the workers for each language. If there are more, the
#: rarest are left to the shorter sequences they contain.
MOST_SEQUENCES = 60_000
#: One labelled text in this many is kept from the counts to calibrate on.
CALIBRATE_ONE_IN = 20
#: Most texts to calibrate on.
MOST_CALIBRATED = 5_000
#: Share of a language's own texts that may be found unlike it.
REJECTED_SHARE = 0.001

UNKNOWN = "und"

_POWERS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(ORDER)], np.uint64)
_LENGTHS = np.array([k * 0xC2B2AE3D27D4EB4F % (1 << 64) for k in range(ORDER + 1)], np.uint64)
#: Words kept by each worker process, about 20 MB, and different words counted at a time.
_KEPT_WORDS = 100_000
#: Characters of text whose words are looked up together.
_BATCH_CHARS = 1_000_000
#: ASCII letters in lower case, and a space for all other ASCII characters.
_SPELLED = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def split_words(text: str | None) -> list[bytes]:
    """The words of a whole text. Beside ASCII their letters are as written, and
    signs may still be among them; ``_spell`` sees to both, once for each word."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_SPELLED).split()


def _spell(word: bytes) -> str:
    word = word.decode("utf-8", "surrogatepass")
    return word if word.isascii() else "".join(filter(str.isalpha, word.lower()))


def _sequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the letters of the words, and the space after each, are foretold from.

    Returns the distinct sequences of ORDER code points, the last letter first; the
    number of each letter's sequence, word by word; and how many letters each word has."""
    spelt = [*map(_spell, words)]
    pad = " " * (ORDER - 1)
    codes = np.frombuffer("".join([f"{pad}{w} " for w in spelt]).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, spelt), np.int64, len(spelt)) + 1
    places = np.arange(lengths.sum()) + np.repeat((np.arange(len(spelt)) + 1) * (ORDER - 1), lengths)
    hashes = sum(codes[places - k] * _POWERS[k] for k in range(ORDER))
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    return codes[places[first] - np.arange(ORDER)[:, None]], which, lengths


def _sequence_hashes(sequences: list[str]) -> np.ndarray:
    """64-bit hashes of sequences of up to ORDER letters: a sum over their code
    points, each times a power by its place from the end."""
    codes = np.frombuffer("".join(sequences).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, sequences), np.int64, len(sequences))
    ends = np.cumsum(lengths)
    place = np.repeat(ends, lengths) - 1 - np.arange(len(codes))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _POWERS[place], dtype=np.uint64)])
    return sums[ends] - sums[ends - lengths] + _LENGTHS[lengths]


def _as_sequences(lang: str, words: Counter) -> pd.DataFrame:
    """How often each sequence of ORDER letters occurs in counted words."""
    letters, which, lengths = _sequences([*words])
    n = np.bincount(which, np.repeat(np.fromiter(words.values(), float, len(words)), lengths))
    text = letters[::-1].T.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
    return pd.DataFrame({"lang": lang, "sequence": [text[k:k + ORDER] for k in range(0, len(text), ORDER)],
                         "n": n.astype(np.int64)})


def _longest_sequences(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sequences of all texts, counted for some of the words at a time."""
    words: dict[str, Counter] = {}
    for part in parts:
        for lang, text in zip(part["lang"], part["text"]):
            counted = words.setdefault(lang, Counter())
            counted.update(split_words(text))
            if len(counted) > _KEPT_WORDS:
                yield _as_sequences(lang, words.pop(lang))
    for lang, counted in words.items():
        if counted:
            yield _as_sequences(lang, counted)


@F.pandas_udf(T.LongType())
def _hash(sequences: pd.Series) -> pd.Series:
    return pd.Series(_sequence_hashes(sequences.tolist()).view(np.int64))


@dataclass
class LanguageModels:
    """``hashes`` is sorted; row k of ``seen`` and ``rest`` belongs to its k-th
    sequence, and their columns to ``languages``. ``seen`` is the sequence's own
    part of the chance of its last letter; ``rest`` the share that a letter after
    the sequence takes from the next shorter one."""

    languages: list[str]
    hashes: np.ndarray
    seen: np.ndarray
    rest: np.ndarray
    letters: int
    sharpness: float = 1.0
    usual: np.ndarray | None = None
    limit: np.ndarray | None = None
    known: dict[bytes, int] = field(default_factory=dict)
    scores: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "scores": None}  # each worker learns its own words

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The row of each hash; the last one, which is neutral, for unknown ones."""
        at = np.searchsorted(self.hashes, hashes)
        found = self.hashes[np.minimum(at, len(self.hashes) - 1)] == hashes
        return np.where(found, at, len(self.hashes))

    def _score_words(self, words: list[bytes]) -> np.ndarray:
        """For each word, its letters with the space after it, and minus the log of
        its chance in each language. All zero for a word without letters."""
        letters, which, lengths = _sequences(words)
        chance = 1 / (self.letters + 1)
        for k in range(ORDER):
            whole = sum(letters[j] * _POWERS[j] for j in range(k + 1)) + _LENGTHS[k + 1]
            before = sum((letters[j + 1] * _POWERS[j] for j in range(k)), np.zeros_like(whole)) + _LENGTHS[k]
            chance = self.seen[self._find(whole)] + self.rest[self._find(before)] * chance
        sums = np.add.reduceat(-np.log(chance)[which], np.cumsum(lengths) - lengths, axis=0)
        return np.where(lengths[:, None] > 1, np.column_stack([lengths, sums]), 0)

    def _score_batch(self, texts: list[str | None]) -> np.ndarray:
        """Sums over the words of each text."""
        if self.scores is None:
            self.scores = np.zeros((0, len(self.languages) + 1))
        split = [*map(split_words, texts)]
        ids = self.known
        new = [*set(chain(*split)).difference(ids)]
        if new:
            ids.update(zip(new, range(len(ids), len(ids) + len(new))))
            self.scores = np.concatenate([self.scores, self._score_words(new)])
        rows = np.fromiter(map(ids.__getitem__, chain(*split)), np.int64)
        sums = np.concatenate([np.zeros((1, self.scores.shape[1])), np.cumsum(self.scores[rows], axis=0)])
        ends = np.cumsum([*map(len, split)])
        while len(ids) > _KEPT_WORDS:  # what comes first is what comes most
            ids.popitem()
        self.scores = self.scores[:len(ids)]
        return sums[ends] - sums[np.concatenate([[0], ends[:-1]])]

    def score(self, texts: list[str | None]) -> np.ndarray:
        """For each whole text its letters, and its cross-entropy for each letter in
        each language; all zero without letters."""
        out, start = [np.zeros((0, len(self.languages) + 1))], 0
        while start < len(texts):
            end, chars = start, 0
            while end < len(texts) and chars < _BATCH_CHARS:
                chars += len(texts[end] or "")
                end += 1
            out.append(self._score_batch(texts[start:end]))
            start = end
        total = np.concatenate(out)
        total[:, 1:] /= np.maximum(total[:, :1], 1)
        return total

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """How likely each language is, from rows of ``score``."""
        odds = -self.sharpness * np.sqrt(scores[:, :1]) * scores[:, 1:]
        odds = np.exp(odds - odds.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)

    def calibrate(self, scores: np.ndarray, truth: np.ndarray) -> None:
        """Fits how sure a choice is, and each language's limit, to ``scores`` of
        texts in the languages numbered ``truth``. A little doubt is mixed in, so that
        a few texts without an error don't make it certain."""
        doubt = 1 / (len(truth) + 2)
        best = -math.inf
        for sharpness in np.geomspace(0.1, 100, 61) if len(truth) else [1.0]:
            self.sharpness = float(sharpness)
            p = self.chances(scores) if len(truth) else np.ones((0, len(self.languages)))
            right = p[np.arange(len(truth)), truth]
            fit = ((1 - doubt) * np.log(right + 1e-300) + doubt * np.log(1 - right + 1e-9)).sum()
            if fit > best:
                best, chosen = fit, self.sharpness
        self.sharpness = chosen
        n = len(self.languages)
        self.usual, self.limit = np.full(n, math.inf), np.full(n, 0.0)
        for k in set(truth.tolist()):
            own = scores[truth == k]
            self.usual[k] = np.median(own[:, k + 1])
            self.limit[k] = np.quantile((own[:, k + 1] - self.usual[k]) * np.sqrt(own[:, 0]), 1 - REJECTED_SHARE)


def _count_sequences(labelled: DataFrame) -> DataFrame:
    """(lang, order, sequence, n) over all texts: n is how often a sequence of
    ORDER letters occurs, and for shorter ones how many letters come before it."""
    found = labelled.select("lang", "text").mapInPandas(_longest_sequences, "lang string, sequence string, n long")
    longest = stage(found.groupBy("lang", "sequence").agg(F.sum("n").alias("n")), "letter-sequences")
    counted, out = longest, longest.select("lang", F.lit(ORDER).alias("order"), "sequence", "n")
    for order in range(ORDER - 1, 0, -1):
        counted = counted.groupBy("lang", F.substring("sequence", 2, order).alias("sequence")).agg(F.count(F.lit(1)).alias("n"))
        out = out.unionByName(counted.select("lang", F.lit(order).alias("order"), "sequence", "n"))
    return out


def _shares(counts: DataFrame, most: int) -> DataFrame:
    """(lang, hash, seen, rest) for the sequences that are sent to the workers."""
    once, twice = (F.count_if(F.col("n") == k) for k in (1, 2))
    halvings = [1 - 0.5 ** k for k in range(1, 41)]
    # The least count at which no more than ``most`` sequences of a language remain.
    enough = F.coalesce(*[
        F.when(F.col("sequences") * (1 - share) <= most, F.col("cuts")[k - 1] if k else F.lit(0).cast("long"))
        for k, share in enumerate([0.0, *halvings])])
    least = counts.groupBy("lang").agg(
        F.count(F.lit(1)).alias("sequences"), F.percentile_approx("n", halvings, 10_000).alias("cuts")).select(
        "lang", enough.alias("least"))
    discounts = counts.groupBy("lang", "order").agg(((once + 0.5) / (once + 2 * twice + 1)).alias("discount"))
    context = F.substring(F.col("sequence"), F.lit(1), F.col("order") - 1)
    weighed = (
        counts.withColumn("context", context)
        .withColumn("total", F.sum("n").over(Window.partitionBy("lang", "order", "context")))
        .join(discounts, ["lang", "order"]).join(least, "lang").where(F.col("n") > F.col("least"))
        .select("lang", "sequence", "context", ((F.col("n") - F.col("discount")) / F.col("total")).alias("seen"))
    )
    rest = weighed.groupBy("lang", F.col("context").alias("sequence")).agg((1 - F.sum("seen")).alias("rest"))
    return weighed.select("lang", "sequence", "seen", F.lit(None).cast("double").alias("rest")).unionByName(
        rest.select("lang", "sequence", F.lit(None).cast("double").alias("seen"), "rest")).groupBy("lang", "sequence").agg(
        F.max("seen").cast("float").alias("seen"), F.max("rest").cast("float").alias("rest")).select(
        "lang", _hash("sequence").alias("hash"), "seen", "rest")


def _as_models(shares: pd.DataFrame, letters: int) -> LanguageModels:
    languages = sorted(shares["lang"].unique())
    hashes, rows = np.unique(shares["hash"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    columns = np.searchsorted(languages, shares["lang"]) if languages else np.zeros(0, int)
    seen, rest = (np.full((len(hashes) + 1, len(languages)), default, np.float32) for default in (0, 1))
    for table, name in ((seen, "seen"), (rest, "rest")):
        there = shares[name].notna().to_numpy()
        table[rows[there], columns[there]] = shares[name].to_numpy(float)[there]
    return LanguageModels(languages, hashes, seen, rest, letters)


def learn_languages(labelled: DataFrame, most: int = MOST_SEQUENCES) -> LanguageModels:
    """Models of all languages in ``labelled`` (text, lang). Rows without either
    are left out; repeated rows count as often as they come. Without any labelled
    text there are no languages."""
    labelled = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    lot = F.pmod(F.xxhash64("text"), F.lit(CALIBRATE_ONE_IN))
    counts = stage(_count_sequences(labelled.where(lot != 0)), "letter-counts")
    letters = counts.where("order = 1").select("sequence").distinct().count()
    models = _as_models(_shares(counts, most).toPandas(), letters)
    if not models.languages:
        return models
    shared = labelled.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([*shared.value.score(texts.tolist())], dtype=object)

    known = labelled.where((lot == 0) & F.col("lang").isin(models.languages))
    rows = (
        known.select("lang", F.xxhash64("text").alias("lot"), score("text").alias("scores"))
        .where(F.col("scores")[0] > 0).orderBy("lot").limit(MOST_CALIBRATED).collect()
    )
    shared.destroy()
    models.calibrate(np.array([r.scores for r in rows]).reshape(len(rows), len(models.languages) + 1),
                     np.array([models.languages.index(r.lang) for r in rows], int))
    return models


def identify(text: Column, models: LanguageModels) -> Column:
    """A struct for each text: ``lang``, the language with the lowest
    cross-entropy; ``score``, how likely it is right, 0 to 1; and ``alike``, false
    if the text is less like that language than almost all texts in it are.

    A null text and one without letters have the language ``und``, score 0 and
    ``alike`` false, and so does every text if no language was learned."""
    if not models.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("alike"))
    shared = SparkSession.active().sparkContext.broadcast(models)

    @F.pandas_udf("lang string, score double, alike boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        models = shared.value
        scores = models.score(texts.tolist())
        best, some = scores[:, 1:].argmin(1), scores[:, 0] > 0
        rows = np.arange(len(texts))
        above = (scores[rows, best + 1] - models.usual[best]) * np.sqrt(np.maximum(scores[:, 0], 1))
        return pd.DataFrame({
            "lang": np.where(some, np.array(models.languages, object)[best], UNKNOWN),
            "score": np.where(some, models.chances(scores)[rows, best], 0.0),
            "alike": some & (above <= models.limit[best]),
        })

    return judge(text)
