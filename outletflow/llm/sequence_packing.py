"""Packing documents into training sequences of fixed length.

Only how many pieces there are of each length matters for how they combine, so
the packing is planned on that histogram, whose size doesn't depend on the
corpus. The plan is a configuration linear program: a configuration is a
combination of lengths that fits into one sequence, and the program covers all
pieces with as few configurations as it can. One greedy pass, or putting the
longest pieces first where they fit best, often fills all sequences; nothing
can be better then. Else multiplicative weights solve the program: in many small
steps, lengths that lag behind gain price exponentially, and a knapsack by
dynamic programming finds the configurations worth most at these prices. The
prices also give a bound that no packing can beat, which tells when to stop. The
solution is then rounded to whole sequences, and the few pieces left over go
where they fit best.

Every piece then finds its place from its rank among pieces of its length.
Ranks come from counts over small groups, so no task holds a whole length.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outletflow.llm.token_words import word_encoder

SEQUENCE_TOKENS = 2048
#: Id that ends each document.
DOCUMENT_END = 0
#: Groups in which pieces of one length are counted.
RANK_GROUPS = 1024
#: A packing is good enough this near to a bound that none can beat.
TOLERANCE = 0.002
#: Small steps at one set of configurations, and how often new ones are looked for.
STEPS, SEARCHES = 4000, 20


def _knapsack(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each capacity up to the given one, the best total price and the
    index of one length that is part of it (-1: nothing fits)."""
    best, pick = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for c in range(int(lengths[0]), capacity + 1):
        worth = prices[:fits[c]] + best[c - lengths[:fits[c]]]
        k = int(worth.argmax())
        best[c], pick[c] = worth[k], k
    return best, pick


def greedy_configurations(counts: dict[int, int], capacity: int,
                          rate: float = 0.05) -> dict[tuple[int, ...], float]:
    """Fractional uses of configurations (sorted lengths) that together hold
    the pieces in ``counts``, by length, once.

    In every round, prices follow the lengths, raised by ``rate`` for what
    still waits, and each configuration found is used until it has no more of
    one of its lengths. So every round ends at least one length, and there are
    at most as many rounds as lengths."""
    lengths = np.array(sorted(counts))
    number = np.array([counts[n] for n in lengths], float)
    left = number.copy()
    used: dict[tuple[int, ...], float] = {}
    while len(lengths):
        waiting = left / number
        _, pick = _knapsack(lengths, lengths / capacity * np.exp(rate * waiting), capacity)
        taken = np.zeros(len(lengths), bool)
        for first in np.argsort(-waiting, kind="stable"):
            chosen, room = [int(first)], capacity - int(lengths[first])
            while pick[room] >= 0:
                chosen.append(int(pick[room]))
                room -= int(lengths[chosen[-1]])
            # One price list serves several configurations, as long as they share no length.
            if taken[chosen].any():
                continue
            taken[chosen] = True
            uses = Counter(chosen)
            step = min(left[k] / n for k, n in uses.items())
            for k, n in uses.items():
                left[k] -= step * n
            key = tuple(sorted(int(lengths[k]) for k in chosen))
            used[key] = used.get(key, 0.0) + step
        open_lengths = left > 1e-6 * number
        lengths, number, left = lengths[open_lengths], number[open_lengths], left[open_lengths]
    return used


def _cover(uses: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often to use each configuration (a row of ``uses``: pieces by length)
    to cover ``number`` pieces, and the average price of a piece by length."""
    shares = uses / number
    steps = 1 / shares.max(axis=1)  # a use that covers a length whole
    by_length, of = np.ascontiguousarray(shares.T), [np.flatnonzero(x) for x in uses]
    covered, times, total = np.zeros(len(number)), np.zeros(len(uses)), np.zeros(len(number))
    rate = (np.log(len(number) + 1) / STEPS) ** 0.5 * 2
    for step in range(STEPS):
        if step % 50 == 0:  # in between, only what the last step covered is priced anew
            prices = np.exp(-rate * (covered - covered.min()))
            base, worth = covered.min(), shares @ prices
        total += prices / prices.sum()
        best = int(worth.argmax())
        held = of[best]
        covered[held] += steps[best] * shares[best, held]
        times[best] += steps[best]
        after = np.exp(-rate * (covered[held] - base))
        worth += (after - prices[held]) @ by_length[held]
        prices[held] = after
    return times / max(covered.min(), 1e-9), total / STEPS / number


def solve_configurations(counts: dict[int, int], capacity: int,
                         known: list[tuple[int, ...]]) -> tuple[dict[tuple[int, ...], float], float]:
    """Fractional uses of configurations (sorted lengths) that together hold
    the pieces in ``counts``, by length, and the least number of sequences that
    any packing needs. ``known`` configurations hold every length."""
    lengths = np.array(sorted(counts))
    number = np.array([counts[n] for n in lengths], float)
    pool = dict.fromkeys(known)
    used, least = {}, float(lengths @ number) / capacity
    for _ in range(SEARCHES):
        uses = np.zeros((len(pool), len(lengths)))
        for row, x in zip(uses, pool):
            np.add.at(row, np.searchsorted(lengths, x), 1)
        times, prices = _cover(uses, number)
        if not used or times.sum() < sum(used.values()):
            used = {x: float(t) for x, t in zip(pool, times) if t > 0}
        best, pick = _knapsack(lengths, prices, capacity)
        least = max(least, float(prices @ number / best[capacity]))
        tried = set(pool)
        pool = dict.fromkeys([*used, *(x for x, t in zip(pool, times) if t > 0)])
        for first in (-1, *range(len(lengths))):  # the best of all, and the best with each length
            chosen, room = ([], capacity) if first < 0 else ([first], capacity - int(lengths[first]))
            while pick[room] >= 0:
                chosen.append(int(pick[room]))
                room -= int(lengths[chosen[-1]])
            pool[tuple(sorted(int(lengths[k]) for k in chosen))] = None
        if tried.issuperset(pool) or sum(used.values()) <= (1 + TOLERANCE) * least:
            break
    return used, least


def _rounded(counts: Counter[int], used: dict[tuple[int, ...], float], capacity: int,
             up: bool) -> Counter[tuple[int, ...]]:
    """Whole uses of configurations, rounded ``up`` or down, and the rest where it fits best."""
    left, plan = Counter(counts), Counter()
    # Full configurations first, often used ones before rare ones.
    for lengths, times in sorted(used.items(), key=lambda x: (-sum(x[0]), -x[1], x[0])):
        uses = Counter(lengths)
        whole = min(int(np.ceil(times - 1e-9) if up else times + 1e-9), *(left[n] // k for n, k in uses.items()))
        if whole > 0:
            plan[lengths] += whole
            left -= Counter({n: k * whole for n, k in uses.items()})
    plan.update(_best_fit(left, capacity))
    return plan


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Configurations and how many sequences use each; together they hold every
    piece in ``counts`` once."""
    left = Counter({n: c for n, c in counts.items() if c > 0})
    if not left:
        return []
    plans = [_rounded(left, greedy_configurations(left, capacity), capacity, True), _best_fit(left, capacity)]
    fewest = max(sum(n * c for n, c in left.items()) / capacity, sum(c for n, c in left.items() if 2 * n > capacity))
    if min(p.total() for p in plans) > np.ceil((1 + TOLERANCE) * fewest):
        used, _ = solve_configurations(left, capacity, [x for p in plans for x, times in p.items() if times])
        plans += [_rounded(left, used, capacity, up) for up in (True, False)]
    return sorted(((x, times) for x, times in min(plans, key=Counter.total).items() if times), reverse=True)


def _best_fit(counts: Counter[int], capacity: int) -> Counter[tuple[int, ...]]:
    """Longest piece first, each into the fullest sequence that has room. Equal
    sequences are kept as one with a count."""
    by_room: dict[int, Counter[tuple[int, ...]]] = {capacity: Counter()}
    rooms = np.zeros(capacity + 1, np.int64)
    for n in sorted(counts, reverse=True):
        missing = counts[n]
        while missing:
            open_rooms = np.flatnonzero(rooms[n:capacity]) + n
            if not len(open_rooms):
                fill = min(missing, capacity // n)
                times = missing // fill
                room, key = capacity - fill * n, (n,) * fill
                missing -= times * fill
            else:
                old = int(open_rooms[0])
                key, there = next(iter(by_room[old].items()))
                fill = min(missing, old // n)
                times = min(there, missing // fill)
                by_room[old][key] -= times
                by_room[old] += Counter()
                rooms[old] -= times
                room, key = old - fill * n, tuple(sorted((*key, *(n,) * fill)))
                missing -= times * fill
            by_room.setdefault(room, Counter())[key] += times
            rooms[room] += times
    return sum(by_room.values(), Counter())


def token_pieces(docs: DataFrame, vocabulary: str, text: str = "text",
                 tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``docs`` with its texts as token ids (null: empty), each ended by
    DOCUMENT_END and cut into pieces only where it is longer than ``tokens``.
    The text's place is taken by ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length`` and ``ids`` (unsigned little-endian 32-bit
    numbers). ``vocabulary`` is a tokenizer file that every executor can open."""
    end = np.array([DOCUMENT_END], "<u4").tobytes()

    @F.pandas_udf("array<binary>")
    def cut(texts: pd.Series) -> pd.Series:
        whole = (ids + end for ids in word_encoder(vocabulary).encode(texts.tolist()))
        return pd.Series([[ids[k:k + 4 * tokens] for k in range(0, len(ids), 4 * tokens)] for ids in whole],
                         dtype=object)

    others = [F.col(f"`{c}`") for c in docs.columns
              if c.lower() not in (text.lower(), "piece", "start", "length", "ids")]
    return docs.select(*others, F.posexplode(cut(F.col(f"`{text}`"))).alias("piece", "ids")).select(
        *others, "piece", (F.col("piece").cast("long") * tokens).alias("start"),
        (F.length("ids") / 4).cast("long").alias("length"), "ids")


def _places(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each length, which ranks go where: length, first and last rank,
    pieces a sequence, first sequence, offset of the first of them."""
    next_rank: Counter[int] = Counter()
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for n, k in sorted(Counter(lengths).items(), reverse=True):
            rows.append((n, next_rank[n], next_rank[n] + k * times - 1, k, sequence, offset))
            next_rank[n] += k * times
            offset += n * k
        sequence += times
    return rows


def pack_pieces(pieces: DataFrame, order: list[Column], tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its sequence, and its
    place there. Sequences hold at most ``tokens``, without gaps.

    ``pieces`` has a column ``length`` (1 to ``tokens``) and is read three
    times, so stage it first. ``order`` tells rows apart; rows equal in it may
    change places with each other."""
    group = F.pmod(F.xxhash64(*order), F.lit(RANK_GROUPS))
    rows = pieces.drop("sequence_id", "offset").withColumn("_pack_group", group)
    counts = rows.groupBy(F.col("length").alias("_pack_length"), "_pack_group").count()
    by_length = counts.groupBy("_pack_length").agg(F.sum("count")).collect()  # at most ``tokens`` rows
    places = _places(plan_sequences({int(n): c for n, c in by_length}, tokens))
    before = Window.partitionBy("_pack_length").orderBy("_pack_group").rowsBetween(Window.unboundedPreceding, -1)
    base = counts.select(
        "_pack_length", F.col("_pack_group").alias("_pack_of"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_pack_base"))
    within = Window.partitionBy("length", "_pack_group").orderBy(*order)
    ranked = rows.withColumn("_pack_rank", F.row_number().over(within) - 1).join(
        base, (F.col("length") == F.col("_pack_length")) & (F.col("_pack_group") == F.col("_pack_of")))
    rank = F.col("_pack_base") + F.col("_pack_rank")
    # The plan's size is bounded by the number of lengths, not by the corpus.
    where = F.broadcast(pieces.sparkSession.createDataFrame(
        places, "_at_length long, _at_first long, _at_last long, _at_each long, _at_sequence long, _at_offset long"))
    placed = ranked.join(where, (F.col("length") == F.col("_at_length"))
                         & rank.between(F.col("_at_first"), F.col("_at_last")))
    nth = rank - F.col("_at_first")
    return placed.select(
        *[F.col(f"`{c}`") for c in pieces.columns if c.lower() not in ("sequence_id", "offset")],
        (F.col("_at_sequence") + F.floor(nth / F.col("_at_each"))).cast("long").alias("sequence_id"),
        (F.col("_at_offset") + nth % F.col("_at_each") * F.col("length")).cast("long").alias("offset"))
