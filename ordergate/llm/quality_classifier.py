"""Quality of documents from their own words and from the site that they come from.

A logistic classifier reads a document's words.  Each site, and each section of
a site, has a share of good documents; a site with few documents tells little,
so its share is drawn towards that of all documents, and a section's towards its
site's.  How strongly follows from how much the groups really differ (empirical
Bayes).  A document's odds are the classifier's, moved by the share that its
section has without it, so that its own words count once.

The classifier is fitted on at most about ``LABELLED`` labelled documents; the
shares are computed over all documents.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.llm.texts import checkpointed, documents, slices

LABELLED = 8_000
#: Words in fewer labelled documents than this share are no features.
LEAST_SHARE = 0.002
#: Words that begin alike share these beginnings, so that rare words tell something too.
BEGINNINGS = (4, 6)
ITERATIONS, RATE, SPARSITY = 300, 0.05, 0.002
_PARTS = re.compile(r"\w+|[^\w\s]{1,3}")


def features(text: str) -> set[str]:
    """Words, their beginnings and marks that occur in the text, and how much of it repeats or is marks."""
    parts = _PARTS.findall(text.lower())
    found = set(parts)
    n = max(1, len(parts))
    words = sum(1 for p in parts if p[0].isalnum())
    shape = {f" marks {min(9, 10 * (n - words) // n)}", f" distinct {10 * len(found) // n}" if n >= 50 else " short"}
    return found.union(shape, *({w[:k] + "-" for w in found if len(w) > k} for k in BEGINNINGS))


class Classifier:
    """Logistic regression with few non-zero weights, fitted by accelerated gradient descent."""

    def __init__(self, good: np.ndarray, rows: np.ndarray, cols: np.ndarray, names: np.ndarray):
        """``good`` of each text; text ``rows[i]`` has the feature ``names[cols[i]]``."""
        n = len(good)
        mean = min(0.999, max(0.001, float(good.mean()) if n else 0.5))
        self.bias = float(np.log(mean / (1 - mean)))
        counts = np.bincount(cols, minlength=len(names))
        used = counts >= max(4, LEAST_SHARE * n)
        inside = used[cols]
        rows, cols, names = rows[inside], (np.cumsum(used) - 1)[cols[inside]], names[used]
        weights = np.zeros(len(names))
        if len(cols):
            share = counts[used] / n
            pull = SPARSITY * (np.sqrt(share * (1 - share)) + 1e-3)
            first, second = np.zeros_like(weights), np.zeros_like(weights)
            for step in range(ITERATIONS):
                z = self.bias + np.bincount(rows, weights[cols], n)
                miss = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - good
                slope = np.bincount(cols, miss[rows], len(names)) / n + pull * np.sign(weights)
                first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
                weights -= RATE * first / (1 - 0.9 ** (step + 1)) / (np.sqrt(second / (1 - 0.99 ** (step + 1))) + 1e-8)
                self.bias -= 0.5 * miss.mean()
        self.weights = dict(zip(names.tolist(), weights.tolist()))

    def log_odds(self, text: str) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in features(text))


def fit(labelled: DataFrame) -> Classifier:
    """From rows with doc_id, text and good (0 or 1); others than 0 and 1 are left out."""
    def found(batches):
        for rows in slices(batches, "text"):
            yield pd.DataFrame({"found": [sorted(features(t)) for t in rows["text"]], "good": rows["good"]})

    rows = labelled.filter("good in (0, 1)")
    n = rows.count()
    part = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1 << 40)) < F.lit(int((1 << 40) * min(1.0, LABELLED / max(1, n))))
    known = rows.filter(part).select("text", F.col("good").cast("int").alias("good")).mapInPandas(found, "found array<string>, good int").toArrow()
    lists = pa.concat_arrays(known["found"].chunks) if known.num_rows else pa.array([], pa.list_(pa.string()))
    words = lists.flatten().dictionary_encode()
    return Classifier(known["good"].to_numpy().astype(float), np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())),
                      words.indices.to_numpy(), words.dictionary.to_numpy(zero_copy_only=False))


def _strength(groups: DataFrame, parent: str) -> float:
    """How many documents the share ``parent`` weighs, from how far the means of ``groups`` (n, mean) lie from it."""
    spread = F.col(parent) * (1 - F.col(parent))
    real = groups.agg(  # variance between groups beyond what chance gives groups of their size
        (F.sum(F.col("n") * F.pow(F.col("mean") - F.col(parent), 2)) - F.sum(spread)).alias("above"), F.sum("n").alias("n"), F.avg(spread).alias("spread")).first()
    between = max(1e-6, (real["above"] or 0.0) / (real["n"] or 1))
    return max(1.0, (real["spread"] or 0.25) / between - 1)


def _drawn(n: str, mean: str, parent: Column, strength: float, without: Column | None = None) -> Column:
    """A group's mean drawn towards ``parent``; ``without`` is the chance of one of its documents, to be left out."""
    left, gone = (F.lit(0.0), 0) if without is None else (without, 1)
    return (F.col(n) * F.col(mean) - left + strength * parent) / (F.col(n) - gone + strength)


def judge(docs: DataFrame, classifier: Classifier, site: Column, section: Column) -> DataFrame:
    """doc_id, evidence (the classifier's log odds), site_share, section_share, quality (0 to 1) and kept of each row.

    The two shares are those of all other rows of the site and the section.
    A null text is empty; null sites and sections are groups of their own.
    Repeated rows are judged each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def read(batches):
        for rows in slices(batches, "text"):
            yield pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64"), "site": rows["site"], "section": rows["section"],
                                "evidence": [shared.value.log_odds(t) for t in rows["text"]]})

    name = lambda column: F.coalesce(column.cast("string"), F.lit("(none)"))
    rows = checkpointed(docs.select("doc_id", "text", name(site).alias("site"), name(section).alias("section"))
                        .mapInPandas(read, "doc_id long, site string, section string, evidence double"))
    chance = 1 / (1 + F.exp(-F.col("evidence")))
    sections = checkpointed(rows.groupBy("site", "section").agg(F.count("*").alias("n"), F.avg(chance).alias("mean")))
    total = sections.agg(F.sum(F.col("n") * F.col("mean")) / F.sum("n")).first()[0]
    total = min(0.999, max(0.001, 0.5 if total is None else total))
    sites = sections.groupBy("site").agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"), F.sum("n").alias("n")).withColumn("all", F.lit(total))
    by_all = _strength(sites, "all")
    sites = sites.select("site", F.col("n").alias("site_n"), F.col("mean").alias("site_mean"), _drawn("n", "mean", F.col("all"), by_all).alias("site_share"))
    known = checkpointed(sections.join(sites, "site"))
    by_site = _strength(known, "site_share")
    site_share = _drawn("site_n", "site_mean", F.lit(total), by_all, chance)
    section_share = _drawn("n", "mean", site_share, by_site, chance)
    share = F.least(F.lit(0.999), F.greatest(F.lit(0.001), section_share))
    odds = F.col("evidence") + F.log(share / (1 - share)) - F.lit(float(np.log(total / (1 - total))))
    quality = 1 / (1 + F.exp(-odds))
    return rows.join(known.drop("site_share"), ["site", "section"]).select(
        "doc_id", "site", "section", "evidence", site_share.alias("site_share"), section_share.alias("section_share"), quality.alias("quality"), (quality >= 0.5).alias("kept"))


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; good ones are labelled of high quality and not toxic."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("good"))
    return judge(docs, fit(docs.join(labels, "doc_id")), F.col("source"), F.col("lang"))
