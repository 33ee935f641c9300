"""Near copies by SimHash: fingerprints that differ in few bits.

Distinct fingerprints meet in binary tries.  Two fingerprints with at most three
differing bits agree in one of four 16-bit blocks, so each is sent to four tries,
one for each block as the root's path; all tries together see every pair.  A trie
is joined with itself from its root: node pairs descend together, count the bits
in which they differ, and are dropped beyond the limit.  Tries that are too large
for one task are cut into parts, and every pair of parts is joined.

A trie hands on only which fingerprints hang together, never all pairs; chains of
links that cross tries are then followed as connected components.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.llm import components
from ordergate.llm.texts import checkpointed, documents, slices, words

SHINGLE, MAX_BITS, SEED = 3, 3, 42
BLOCKS, BLOCK_BITS = MAX_BITS + 1, 16
#: Fingerprints of one trie that a task joins; larger tries are cut into parts of this size.
PART = 512


def _shingle_hashes(text: str) -> np.ndarray:
    import xxhash

    own = words(text)
    if not own:
        return np.zeros(0, np.uint64)
    joined, hash_ = b" ".join(own), xxhash.xxh64_intdigest
    sizes = np.fromiter(map(len, own), np.int64, len(own))
    ends = np.cumsum(sizes + 1) - 1
    n = max(1, len(own) - SHINGLE + 1)  # fewer words than a shingle has are one
    return np.array([hash_(joined[a:b], SEED) for a, b in zip((ends - sizes)[:n].tolist(), ends[-n:].tolist())], np.uint64)


def _fingerprint_rows(batches):
    for rows in slices(batches, "text", 400_000):
        hashes = [_shingle_hashes(text) for text in rows["text"]]
        sizes = np.array([len(h) for h in hashes])
        prints = np.zeros(len(rows), np.int64)
        some = np.flatnonzero(sizes)
        if len(some):
            bits = np.unpackbits(np.concatenate([hashes[i] for i in some]).astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
            set_ = np.add.reduceat(bits, np.cumsum(sizes[some]) - sizes[some], axis=0, dtype=np.int32)
            prints[some] = np.packbits(2 * set_ > sizes[some, None], axis=1).view(">i8").ravel()
        yield pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64").to_numpy(), "hash": rows["hash"], "fingerprint": prints})


def text_hash() -> Column:
    return F.xxhash64("text")


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, hash of the text and 64-bit fingerprint of each row; without words it is zero."""
    return docs.select("doc_id", "text", text_hash().alias("hash")).mapInPandas(_fingerprint_rows, "doc_id long, hash long, fingerprint long")


def trie_pairs(keys: np.ndarray, tries: np.ndarray, max_bits: int = MAX_BITS, depth: int = BLOCK_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of ``keys`` in the same trie with at most ``max_bits`` differing bits.

    ``keys`` are unsigned, sorted within each trie, and agree in their first
    ``depth`` bits there; ``tries`` tells which trie each belongs to.
    """
    # A node is the range of keys below it; a pair of nodes also has its differing bits so far.
    first = np.flatnonzero(np.diff(tries, prepend=tries[:1] - 1)) if len(tries) else np.zeros(0, np.int64)
    last = np.append(first[1:], len(tries)).astype(np.int64)
    pairs = np.stack([first, last, first, last, np.zeros_like(first)]) if len(first) else np.zeros((5, 0), np.int64)
    found = []
    for bit in range(63 - depth, -2, -1):
        a, a_end, b, b_end, bits = pairs
        single = (a_end - a == 1) & (b_end - b == 1)
        done = single if bit >= 0 else np.ones(len(a), bool)
        ends = pairs[:, done & (a != b)]
        near = np.bitwise_count(keys[ends[0]] ^ keys[ends[2]]) <= max_bits
        found.append(ends[:, near][[0, 2]])
        pairs = pairs[:, ~done]
        if bit < 0 or not pairs.shape[1]:
            break
        a, a_end, b, b_end, bits = pairs
        ones = np.concatenate([[0], np.cumsum((keys >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        crossed = a != b  # a node paired with itself has its two children as one pair, not two
        pairs = np.concatenate([
            np.stack([a, a_mid, b, b_mid, bits]), np.stack([a_mid, a_end, b_mid, b_end, bits]),
            np.stack([a, a_mid, b_mid, b_end, bits + 1]), np.stack([a_mid, a_end, b, b_mid, bits + 1])[:, crossed],
        ], axis=1)
        pairs = pairs[:, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= max_bits)]
    one, two = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return one, two


def _least_linked(n: int, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The least place that each of ``n`` places is linked to, directly or through others."""
    low = np.arange(n)
    while True:
        least = np.minimum(low[one], low[two])
        new = low.copy()
        for ends in (one, two, low[one], low[two]):
            np.minimum.at(new, ends, least)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _join_tries(batches):
    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        keys, tries = rows["key"].to_numpy().view(np.uint64), rows["trie"].to_numpy()
        order = np.lexsort((keys, tries))
        keys, tries = keys[order], tries[order]
        prints = rows["fingerprint"].to_numpy()[order]
        low = _least_linked(len(keys), *trie_pairs(keys, tries))
        linked = low != np.arange(len(low))
        return pd.DataFrame({"a": prints[linked], "b": prints[low[linked]]})

    waiting: list[pd.DataFrame] = []
    for rows in batches:  # in order of tries; the last one may go on in the next batch
        open_ = (rows["trie"] == rows["trie"].iloc[-1]).to_numpy() if len(rows) else np.zeros(0, bool)
        if open_.all():
            waiting.append(rows)
            continue
        yield joined(pd.concat([*waiting, rows[~open_]]))
        waiting = [rows[open_]]
    if waiting:
        yield joined(pd.concat(waiting))


def links(prints: DataFrame) -> DataFrame:
    """a, b: fingerprints that are connected, enough of them to connect all within the bit limit.

    ``prints`` has distinct values in ``fingerprint``.
    """
    block = F.posexplode(F.array(*(F.shiftleft("fingerprint", BLOCK_BITS * i).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - BLOCK_BITS * i)) if i else F.col("fingerprint") for i in range(BLOCKS))))
    keyed = prints.select("fingerprint", block.alias("block", "key")).withColumn(
        "trie", F.col("block") * (1 << BLOCK_BITS) + F.shiftrightunsigned("key", 64 - BLOCK_BITS))
    # There are at most BLOCKS * 65536 tries, so their list is small whatever the input.
    large = keyed.groupBy("trie").count().filter(F.col("count") > PART).select("trie", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    meets = keyed.join(F.broadcast(large), "trie", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pair = F.least("own", "other") * F.lit(1 << 20).cast("long") + F.greatest("own", "other")
    dealt = meets.select("fingerprint", "key", F.when(F.col("parts") == 1, F.col("trie").cast("long")).otherwise(F.xxhash64("trie", pair)).alias("trie"))
    return dealt.repartition("trie").sortWithinPartitions("trie").mapInPandas(_join_tries, "a long, b long")


def near_copies(docs: DataFrame) -> DataFrame:
    """doc_id, hash of the text, fingerprint (16 hex digits) and component_id, the least doc_id reachable, of each row.

    Rows without an id get the component of their fingerprint, null if no row there has an id.
    """
    rows = checkpointed(fingerprints(docs))
    prints = checkpointed(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = components.roots(links(prints))
    rooted = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "hash", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` but near copies of a text with a smaller doc_id.

    Of different texts that share an id, each stays or goes by itself.  Rows
    without an id stay.
    """
    gone = near_copies(docs).filter("doc_id <> component_id").select(F.col("doc_id").alias("_id"), F.col("hash").alias("_hash")).distinct()
    same = (docs["doc_id"] == F.col("_id")) & (text_hash().eqNullSafe(F.col("_hash")))
    return docs.join(gone, same, "left_anti").select(*docs.columns)


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near copies that each document belongs to."""
    return near_copies(documents(spark, folder)).drop("hash")
