"""Which languages a text is written in, and in what proportions.

Letter trigrams are counted per language over all training texts.  A text is then
a mixture: each word comes from one of its languages, and expectation-maximisation
finds their proportions.  Languages are dropped, the rarest first, as long as the
likelihood less a penalty for each language doesn't fall, so a text gets the few
languages that its words really speak for.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.llm.texts import documents, remainder, slices

#: Trigrams share this many counters per language.
GRAMS = 1 << 16
SMOOTHING, ROUNDS = 0.5, 12
UNKNOWN = "und"
_LETTERS = re.compile(r"[^\W\d_]+")


def _words(text: str) -> list[str]:
    """Runs of letters, in small ones."""
    words = _LETTERS.findall(text.lower())
    if words and not "".join(words).isalpha():  # fractions, superscripts and the like match too, but are no letters
        words = "".join(c if c.isalpha() else " " for c in " ".join(words)).split()
    return words


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counter of each trigram, its first place in each word, and the number of words of each text.

    A word is read with a space at either end, so it has as many trigrams as letters.
    """
    words = [_words(t) for t in texts]
    flat = [w for t in words for w in t]
    lengths = np.fromiter(map(len, flat), np.int64, len(flat))
    codes = np.frombuffer((" " + "  ".join(flat) + " ").encode("utf-32-le", "surrogatepass"), "<u4") if flat else np.zeros(0, np.uint32)
    hashes = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D) if flat else codes
    hashes = (hashes ^ hashes >> np.uint32(15)) & np.uint32(GRAMS - 1)
    starts = np.cumsum(lengths) - lengths
    if len(flat):  # two more trigrams would begin at the end of each word but the last
        inside = np.ones(len(hashes), bool)
        ends = (starts + lengths + 2 * np.arange(len(flat)))[:-1]
        inside[ends] = inside[ends + 1] = False
        hashes = hashes[inside]
    return hashes.astype(np.int64), starts, np.array([len(t) for t in words], np.int64)


def _count(batches):
    counts: dict[str, np.ndarray] = {}
    for rows in slices(batches, "text"):
        for lang, own in rows.groupby("lang"):
            grams = _grams(own["text"].tolist())[0]
            counts[lang] = counts.get(lang, 0) + np.bincount(grams, minlength=GRAMS)
    for lang, n in counts.items():
        grams = np.flatnonzero(n)
        yield pd.DataFrame({"lang": lang, "gram": grams, "n": n[grams]})


class Languages:
    def __init__(self, counts: pd.DataFrame):
        self.names = np.array(sorted(counts["lang"].unique()), object)
        table = np.zeros((len(self.names), GRAMS))
        table[np.searchsorted(self.names, counts["lang"].to_numpy(object)), counts["gram"]] = counts["n"]
        table += SMOOTHING
        self.log = np.ascontiguousarray(np.log(table / table.sum(1, keepdims=True)).T.astype(np.float32))

    def shares(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Proportion of each language in each text, and how sure it is that the first one is right; zero without letters."""
        grams, starts, n = _grams(texts)
        shares, sure = np.zeros((len(texts), len(self.names))), np.zeros(len(texts))
        some = np.flatnonzero(n)
        if not len(some) or not len(self.names):
            return shares, sure
        words = np.add.reduceat(self.log[grams], starts, axis=0).astype(np.float64)
        n = n[some]
        first = np.cumsum(n) - n
        alone = np.add.reduceat(words, first, axis=0)
        penalty = np.log(n + 1.0)
        best = alone.max(1)
        chance = np.exp(alone - best[:, None])
        shares[some, alone.argmax(1)] = 1
        sure[some] = 1 / chance.sum(1)
        # No mixture is likelier than each word in its own best language, so most texts need no further look.
        mixed = np.flatnonzero(np.add.reduceat(words.max(1), first) - best > penalty)
        for i in mixed:
            own = self._mixture(words[first[i]:first[i] + n[i]], penalty[i], best[i])
            if own is not None:
                shares[some[i]], sure[some[i]] = own, 1
        return shares, sure

    def _mixture(self, words: np.ndarray, penalty: float, alone: float) -> np.ndarray | None:
        """Proportions of the best set of at least two languages; None if one language is better."""
        top = words.max(1, keepdims=True)
        chance = np.exp(words - top)
        kept, best = np.arange(words.shape[1]), None
        while len(kept) > 1:
            own, share = chance[:, kept], np.full(len(kept), 1 / len(kept))
            for _ in range(ROUNDS):
                parts = own * share
                share = (parts / parts.sum(1, keepdims=True)).mean(0)
            value = float((np.log(own @ share) + top[:, 0]).sum()) - penalty * (len(kept) - 1)
            if best is None or value >= best[0]:
                best = value, kept, share
            kept = np.delete(kept, share.argmin())
        if best is None or best[0] <= alone:
            return None
        out = np.zeros(words.shape[1])
        out[best[1]] = best[2]
        return out


def learn(docs: DataFrame) -> Languages:
    """From rows with text and lang; those without lang are left out.

    What reaches the driver is one table of counters for each language.
    """
    counts = docs.filter("lang is not null").select("text", "lang").mapInPandas(_count, "lang string, gram int, n long")
    return Languages(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())


def predict(docs: DataFrame, languages: Languages) -> DataFrame:
    """doc_id, lang_pred, score and langs (each language's proportion) of each row.

    Without letters, a null text included, the language is "und" with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def read(batches):
        known = shared.value
        for rows in slices(batches, "text", max(20_000, 2_000_000 // max(1, len(known.names)))):
            shares, sure = known.shares(rows["text"].tolist())
            first = shares.argmax(1) if shares.shape[1] else np.zeros(len(rows), int)
            most = shares.max(1) if shares.shape[1] else np.zeros(len(rows))
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].astype("Int64"), "lang_pred": [known.names[i] if m else UNKNOWN for i, m in zip(first, most)],
                "score": most * sure, "langs": [[(known.names[i], x[i]) for i in np.flatnonzero(x)] for x in shares]})

    return docs.select("doc_id", "text").mapInPandas(read, "doc_id long, lang_pred string, score double, langs array<struct<lang: string, share: double>>")


def identify(docs: DataFrame, training: Column) -> DataFrame:
    return predict(docs, learn(docs.filter(training)))


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the last quarter is held out."""
    part = remainder("doc_id", 4)
    found = identify(documents(spark, folder), part != 2)
    return found.select("doc_id", (part == 2).alias("held_out"), "lang_pred", "score", "langs")
