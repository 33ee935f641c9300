"""Pack tokenised documents into as few sequences of a fixed length as possible.

Documents longer than a sequence are cut into full pieces and a rest; nothing
else is cut.  Pieces are dealt at random into shards of about ``SHARD`` pieces.
Each shard starts from best fit and then searches: it takes the emptiest
sequence and moves a document out, or exchanges one for one, two for one or one
for two, always towards a fuller sequence, so that the sum of squared fills
grows, until sequences run empty or no such exchange is left.  What is still
underfull then meets the same of the other shards, dealt anew for as long as that
saves sequences.
"""

from __future__ import annotations

import math
import os
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.llm import subwords
from ordergate.llm.texts import checkpointed, documents, slices, words

SEQUENCE = 4096
SHARD = 4096
END_ID = 1
#: Sequences filled less than this share meet those of other shards.
OPEN_BELOW = 0.99


def tokenise(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """doc_id, piece, start, length and ids (little-endian unsigned 32-bit) of each document's pieces.

    A document is the ids of its text, then the end id.  A null text is empty,
    so it has one piece with the end id alone.  Repeated rows give repeated pieces.
    """
    def cut(batches):
        word_ids = subwords.tokenizer_words(tokenizer)
        for rows in slices(batches, "text"):
            texts = [words(t) for t in rows["text"]]
            ids, of_word = word_ids([w for t in texts for w in t])
            ids, places = ids.astype("<u4"), np.concatenate([[0], np.cumsum(of_word)])
            stops = places[np.cumsum([len(t) for t in texts])]
            out, begin = [], 0
            for doc_id, stop in zip(rows["doc_id"], stops):
                own = np.append(ids[begin:stop], np.uint32(END_ID)).astype("<u4")
                begin = stop
                for piece, start in enumerate(range(0, len(own), sequence)):
                    part = own[start:start + sequence]
                    out.append((doc_id, piece, start, len(part), part.tobytes()))
            made = pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids"])
            yield made.assign(doc_id=made["doc_id"].astype("Int64"))

    return docs.select("doc_id", "text").mapInPandas(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each length: longest first, each into the fullest bin that has room."""
    of = np.empty(len(lengths), np.int64)
    free: dict[int, list[int]] = {}
    spaces = 0  # bit s is set while a bin with s free places exists
    used = 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        wide = spaces >> length
        if wide:
            space = length + (wide & -wide).bit_length() - 1
            bin_ = free[space].pop()
            if not free[space]:
                spaces ^= 1 << space
        else:
            bin_, space, used = used, capacity, used + 1
        of[i] = bin_
        space -= length
        if not free.setdefault(space, []):
            spaces |= 1 << space
        free[space].append(bin_)
    return of


def _offers(lengths: np.ndarray, of: np.ndarray, places: np.ndarray) -> np.ndarray:
    """What bins can hand over, among ``places``: total length, bin, first document, second one (or -1).

    Documents of one length are as good as each other, so two of each length are
    enough; a bin then has few pairs, however many documents are in it.
    """
    places = places[np.lexsort((lengths[places], of[places]))]
    keys = of[places] * (lengths.max() + 1) + lengths[places]
    places = places[np.append([True, True], keys[2:] != keys[:-2])[:len(places)]]
    found = [np.stack([lengths[places], of[places], places, np.full(len(places), -1)])]
    for lag in range(1, len(places)):
        a, b = places[:-lag], places[lag:]
        same = of[a] == of[b]
        if not same.any():
            break
        found.append(np.stack([lengths[a] + lengths[b], of[a], a, b])[:, same])
    return np.concatenate(found, axis=1)


def _best_exchange(give: np.ndarray, back: np.ndarray, fill: np.ndarray, capacity: int) -> tuple[int, np.ndarray, np.ndarray] | None:
    """The exchange that moves most from the bins of ``give`` to those of ``back``, always to a fuller bin than there was.

    One of the two sides must be a single bin.  Two documents never go for two.
    """
    best = None
    for gives, backs in ((give, back[:, back[3] < 0]), (give[:, give[3] < 0], back[:, back[3] >= 0])):
        if not gives.shape[1] or not backs.shape[1]:
            continue
        if (gives[1] == gives[1, 0]).all():  # for each offer back, the longest that fits
            gives = gives[:, np.argsort(gives[0], kind="stable")]
            at = np.searchsorted(gives[0], backs[0] + capacity - fill[backs[1]], "right") - 1
            gives, backs = gives[:, at[at >= 0]], backs[:, at >= 0]
        else:  # for each offer, the shortest back that makes room
            backs = backs[:, np.argsort(backs[0], kind="stable")]
            at = np.searchsorted(backs[0], gives[0] - capacity + fill[backs[1, 0]])
            gives, backs = gives[:, at < backs.shape[1]], backs[:, at[at < backs.shape[1]]]
        gain = gives[0] - backs[0]
        gain = np.where((gain > 0) & (gain + fill[backs[1]] > fill[gives[1]]), gain, 0)
        if len(gain) and gain.max() > (best[0] if best else 0):
            i = int(np.argmax(gain))
            best = int(gain[i]), gives[:, i], backs[:, i]
    return best


def search(lengths: np.ndarray, of: np.ndarray, capacity: int) -> np.ndarray:
    """Exchange documents between underfull bins while squared fill grows; bins that run empty are gone.

    A bin that has no exchange with any other one waits until it takes part in
    one, as only that can bring it a new one; in the end none is left.
    """
    of = of.copy()
    fill = np.bincount(of, lengths).astype(np.int64)
    waits = fill >= capacity
    while True:
        open_ = (fill > 0) & (fill < capacity)
        asking = np.flatnonzero(open_ & ~waits)
        if not len(asking):
            return of
        bin_ = asking[np.argmin(fill[asking])]
        offers = _offers(lengths, of, np.flatnonzero(open_[of]))
        # A bin may also hand nothing back: the document just moves.
        bins = np.flatnonzero(open_)
        nothing = np.stack([np.zeros(len(bins), np.int64), bins, np.full(len(bins), -1), np.full(len(bins), -1)])
        backs = np.concatenate([offers, nothing], axis=1)
        own, own_back = offers[1] == bin_, backs[1] == bin_
        best = _best_exchange(offers[:, own], backs[:, ~own_back], fill, capacity) or _best_exchange(offers[:, ~own], backs[:, own_back], fill, capacity)
        if best is None:
            waits[bin_] = True
            continue
        gain, given, back = best
        giver, taker = given[1], back[1]
        of[given[2:][given[2:] >= 0]] = taker
        of[back[2:][back[2:] >= 0]] = giver
        fill[taker] += gain
        fill[giver] -= gain
        waits[[giver, taker]] = False


def _pack_shard(capacity: int):
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row", ignore_index=True)
        lengths = rows["length"].to_numpy(np.int64)
        of = search(lengths, best_fit(lengths, capacity), capacity)
        by = np.argsort(of, kind="stable")
        firsts = np.flatnonzero(np.diff(of[by], prepend=-1))
        sizes = np.diff(np.append(firsts, len(by)))
        before = np.cumsum(lengths[by]) - lengths[by]
        fill = np.add.reduceat(lengths[by], firsts)
        return pd.DataFrame({
            "row": rows["row"].to_numpy()[by], "length": lengths[by],
            "sequence_id": np.repeat(rows["row"].to_numpy()[by][firsts], sizes),  # a sequence's first piece names it
            "offset": before - np.repeat(before[firsts], sizes), "open": np.repeat(fill < OPEN_BELOW * capacity, sizes),
        })

    return pack


def pack(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """``pieces`` with sequence_id and offset: where each piece of ``length`` ids lies.

    Lengths must be from 1 to ``capacity``.  Columns of ``pieces`` that have the
    names of the new ones are replaced; ties and repeated rows are packed like any others.
    """
    pieces = checkpointed(pieces.drop("sequence_id", "offset"))
    pieces = pieces.withColumn("_row", F.monotonically_increasing_id())
    waiting = pieces.select(F.col("_row").alias("row"), F.col("length").cast("long").alias("length"))
    settled, kept, n, sequences = [], None, pieces.count(), math.inf
    while n:
        shards = math.ceil(n / SHARD)
        dealt = waiting.withColumn("shard", F.pmod(F.xxhash64("row", F.lit(len(settled))), F.lit(shards)))
        packed = checkpointed(dealt.groupBy("shard").applyInPandas(
            _pack_shard(capacity), "row long, length long, sequence_id long, offset long, open boolean"))
        used, n_open, n = packed.agg(F.expr("count_if(offset = 0)"), F.expr("count_if(open and offset = 0)"), F.count_if("open")).first()
        if used >= sequences:  # dealing them anew saved nothing
            settled.append(kept)
            break
        if shards == 1:
            settled.append(packed)
            break
        settled.append(packed.filter("not open"))
        kept, sequences = packed.filter("open"), n_open
        waiting = kept.select("row", "length")
    placed = reduce(DataFrame.unionAll, settled) if settled else None
    if placed is None:
        return pieces.drop("_row").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    placed = placed.select(F.col("row").alias("_row"), "sequence_id", "offset")
    return pieces.join(placed, "_row").drop("_row")


def pack_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Each piece of each document: doc_id, piece, start, length, the CRC-32 of its ids, sequence_id, offset."""
    pieces = tokenise(docs, tokenizer)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4096 ids."""
    return pack_texts(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
