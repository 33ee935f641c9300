"""Stretches in which a text repeats itself word for word at a fixed distance.

A run is a stretch of words with smallest period q that no neighbouring word
extends.  It is at least twice as long as its period, so for q from k to 2k it
holds two equal k-grams q words apart.  For k = 6, 12, 24 and so on, the k-grams
of each text are indexed, pairs of equal ones at such a distance are the seeds,
and each seed is extended along its diagonal.  A table of how far each distance
has been searched keeps a seed from extending what another one has covered.

Work stays near linear even where one word repeats for a whole text: of two equal
k-grams that a seed joins, one must be the last of its own short cycle, and seeds
inside a run of a smaller period are left out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ordergate.llm.texts import slices

#: Words that a run has at least, and the shortest gram that two periods of such a run must share.
MIN_WORDS, GRAM = 12, 6

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def _repeated(classes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the class and place of all members of classes with two or more, in that order."""
    _, numbers, sizes = np.unique(classes, return_inverse=True, return_counts=True)
    more = sizes[numbers] > 1
    numbers, at = numbers[more], at[more]
    order = np.lexsort((at, numbers))
    return numbers[order], at[order]


def _first_grams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeated grams of GRAM words, as _repeated has them."""
    at = np.arange(max(0, len(words) - GRAM + 1))
    numbers = words[at]
    for k in range(1, GRAM):  # only places whose gram so far is repeated can go on
        numbers, at = _repeated(numbers * len(words) + words[at + k], at)
    return numbers, at


def _doubled(numbers: np.ndarray, at: np.ndarray, k: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Repeated grams of 2k words from those of k words."""
    number = np.full(n + k, -1, np.int64)
    number[at] = numbers
    whole = number[at + k] >= 0
    return _repeated(numbers[whole] * n + number[at[whole] + k], at[whole])


def _seeds(numbers: np.ndarray, at: np.ndarray, k: int, low: int, high: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distance and first place of pairs of equal k-grams that are ``low`` to ``high - 1`` words apart.

    Where both grams go on in a cycle of at most k / 2 words, the pair a cycle
    later is as good; only the last one is given.
    """
    width = 2 * (n + high)
    keys = numbers * width + at
    last = np.flatnonzero(np.append(np.diff(keys), width) > k // 2)
    pairs = []
    for near, far in ((low, high), (1 - high, 1 - low)):
        begin, end = np.searchsorted(keys, keys[last] + near), np.searchsorted(keys, keys[last] + far)
        sizes = end - begin
        one = np.repeat(at[last], sizes)
        two = at[np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        pairs.append(np.stack([np.abs(one - two), np.minimum(one, two)]))
    lags, places = np.concatenate(pairs, axis=1)
    order = np.lexsort((places, lags))
    return lags[order], places[order]


def _alike(one: np.ndarray, two: np.ndarray) -> int:
    """How many words two sequences have in common from their start."""
    n, done, step = min(len(one), len(two)), 0, 16
    while done < n:
        differs = one[done:min(n, done + step)] != two[done:min(n, done + step)]
        if differs.any():
            return done + int(differs.argmax())
        done, step = done + len(differs), 2 * step
    return n


def find_runs(words: np.ndarray) -> np.ndarray:
    """start, length and period of all runs in ``words``, by start and then period.

    ``words`` are numbers from 0 to below their count.  Texts can be searched
    together if no two of them share a number.
    """
    n = len(words)
    numbers, at = _first_grams(words.astype(np.int64))
    found, covered = [], {}
    k, low = GRAM, 1
    while len(at):
        lags, places = _seeds(numbers, at, k, low, 2 * k, n)
        if found:  # inside a run of a smaller period this distance is only a multiple of it
            starts, lengths, _ = np.array(sorted(found)).T
            ends = np.maximum.accumulate(starts + lengths)
            run = np.searchsorted(starts, places, "right") - 1
            inside = (run >= 0) & (ends[run] >= places + lags + k)
            lags, places = lags[~inside], places[~inside]
        follows = np.zeros(len(lags), bool)
        follows[1:] = (np.diff(lags) == 0) & (np.diff(places) <= k)
        for lag, place in zip(lags[~follows].tolist(), places[~follows].tolist()):
            searched = covered.get(lag, 0)
            if place < searched:
                continue
            end = place + k + _alike(words[place + k:], words[place + k + lag:])
            start = place - _alike(words[searched:place][::-1], words[searched + lag:place + lag][::-1])
            covered[lag] = end
            if end - start >= max(lag, MIN_WORDS - lag):
                found.append((start, end - start + lag, lag))
        numbers, at = _doubled(numbers, at, k, n)
        k, low = 2 * k, 2 * k
    if not found:
        return np.zeros((0, 3), np.int64)
    runs = pd.DataFrame(found, columns=["start", "length", "period"]).sort_values(["start", "length", "period"])
    # The same stretch under a larger period is no run of its own.
    return runs.drop_duplicates(["start", "length"]).sort_values(["start", "period"]).to_numpy()


def _mark(batches):
    for rows in slices(batches, "text", 400_000):
        own = [text.encode("utf-8", "surrogatepass").split() for text in rows["text"]]
        sizes = np.array([len(x) for x in own])
        first = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(own)), sizes)
        words = np.array([w for x in own for w in x] or [b""], object)[:len(owner)]
        codes, _ = pd.factorize(words)
        # A word gets another number in each text, so that nothing repeats across texts.
        numbers, _ = pd.factorize(codes * len(own) + owner)
        runs = find_runs(numbers)
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(edges[:-1]) == 0
        text_of = owner[runs[:, 0]] if len(runs) else np.zeros(0, np.int64)
        runs[:, 0] -= first[text_of]
        bounds = np.searchsorted(text_of, np.arange(len(own) + 1))
        out = rows.drop(columns="text")
        out["runs"] = [[dict(zip(RUN.names, run)) for run in runs[a:b].tolist()] for a, b in zip(bounds[:-1], bounds[1:])]
        out["collapsed"] = [b" ".join(x if a == b else words[i:i + len(x)][kept[i:i + len(x)]]).decode("utf-8", "surrogatepass")
                            for x, i, a, b in zip(own, first, bounds[:-1], bounds[1:])]
        yield out


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs and collapsed of each row: its runs, and its text with only the first period of each.

    Runs are ordered by start and period and count words from 0.  A word goes if
    it lies in any run after that run's first period; the others are joined by one
    space.  A null text is empty; repeated rows and rows without an id stay apart.
    """
    schema = StructType([docs.schema["doc_id"], StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])
    return docs.select("doc_id", "text").mapInPandas(_mark, schema)


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and checksums of all runs and of the collapsed text, for each row of ``docs``."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
