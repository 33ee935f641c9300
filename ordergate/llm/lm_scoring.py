"""Score texts with a causal self-attention model and the corpus's word shares.

The probability of a word given the text before it mixes two: the
attention model's, over the word's subword ids, and the word's share of all
training words.  The text ends with one more token, the end.  Both parts are
proper distributions, so the score is the log10 probability of the text's words.

* One reading of every training document counts its words and which subword id
  follows which.  So what the model knows grows with the corpus.
* The attention model then learns when to trust those counts, and how the text so
  far shifts them, from every training document.  It starts from spans of at most
  ``SPAN_WORDS`` words in about ``SAMPLE`` of them.  Then it reads all whole training
  texts, dealt by hash into ``TURNS`` parts: tasks sum gradients and expected counts
  over a part, and each part's sums change the model once.
* Words with at least ``FREQUENT`` of all training words, and ``RARE`` occurrences,
  are at most ``1 / FREQUENT`` by arithmetic; they go to the tasks as one broadcast.
  All others are joined with their counts in a shuffle.
* After such a rare word, the next token may also be recalled: ``RECALL`` of its
  probability is the share of times that it followed this word elsewhere in the
  training texts.  A training text's own occurrence doesn't count, so passages that
  stand in more than one place score higher than those that occur once.

Counts are whole numbers and the spans are sorted, so neither the number of cores
nor the partitions of the table change a score.

A null text is an empty one.  Repeated rows are scored each; a null id belongs
to the held-out part.  An empty table gives an empty result.  Columns other than
``doc_id`` and ``text`` are not read, whatever their names.
"""

from __future__ import annotations

import os
import pickle

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordergate.llm import attention, subwords
from ordergate.llm.texts import checkpointed, documents, remainder, slices, words

SAMPLE, SPAN_WORDS = 6_000, 500
FREQUENT, RARE = 2e-6, 100
STEPS = 1_200
#: Parts of the training texts that each change the attention model once, and how far the first one does.
TURNS, RATE = 4, 0.005
#: Subword ids with a row and a column of their own in the table of what follows what; all others share one.
FOLLOWED = 2_048
#: Part of a word's probability that the attention model gives.
WEIGHT = 0.9
#: Part of a token's probability that goes to what followed the same rare word elsewhere.
RECALL = 0.2
#: More ids than any vocabulary file leaves unseen.
UNSEEN_IDS = 100_000
#: Distinct words that a worker remembers with their ids, counts and hashes.
REMEMBERED = 400_000
#: Stand for a text's start and end among subword ids.
START = END = -1


def text_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """word, last, next, n: how often each lower-cased word occurs in the column ``text``, and there one subword id after another where words meet.

    A row counts either a word or a pair of ids.
    """
    def count(batches):
        encode = subwords.ranked_words(vocabulary)
        encode.room(REMEMBERED)
        counts, pairs = np.zeros(0, np.int64), []

        def counted_words() -> pd.DataFrame:
            seen = np.flatnonzero(counts)
            return pd.DataFrame({"word": pd.Series([encode.words[i].decode("utf-8", "replace") for i in seen], dtype=object), "last": None, "next": None, "n": counts[seen]})

        def counted_pairs() -> pd.DataFrame:
            nothing = pd.DataFrame({"last": [], "next": [], "n": []}, dtype="int64")
            return pd.concat([nothing, *pairs]).groupby(["last", "next"], as_index=False).sum().assign(word=None)

        for rows in slices(batches, "text"):
            texts = [words(t) for t in rows["text"]]
            at = encode.numbers([w for t in texts for w in t])
            new = np.bincount(at, minlength=len(counts))
            new[:len(counts)] += counts
            counts = new
            first, last = encode.ends(at)
            stops = np.cumsum([len(t) for t in texts])
            before, after = np.insert(last, np.concatenate([[0], stops[:-1]]), START), np.insert(first, stops, END)
            found, n = np.unique((before.astype(np.int64) << 32) + after, return_counts=True)
            next_ = found.astype(np.int32)
            pairs.append(pd.DataFrame({"last": (found - next_) >> 32, "next": next_, "n": n}))
            if encode.full(REMEMBERED):
                yield counted_words()
                encode.room(REMEMBERED)
                counts = np.zeros(0, np.int64)
            if len(pairs) > 100:
                yield counted_pairs()
                pairs.clear()
        yield counted_words()
        yield counted_pairs()

    return docs.select("text").mapInPandas(count, "word string, last int, next int, n long").groupBy("word", "last", "next").agg(F.sum("n").alias("n"))


def id_pairs(counts: DataFrame, vocabulary: str) -> DataFrame:
    """last, next, begins, n: how often a subword id follows another, at the beginning of a word or inside one, by the ``text_counts``."""
    def inside(batches):
        encode = subwords.ranked_words(vocabulary)
        for rows in batches:
            ids, of_word = encode([w.encode() for w in rows["word"]])
            own = np.ones(len(ids), bool)
            own[np.cumsum(of_word) - of_word] = False
            own = np.flatnonzero(own)
            found = pd.DataFrame({"last": ids[own - 1], "next": ids[own], "n": np.repeat(rows["n"].to_numpy(np.int64), of_word)[own]})
            yield found.groupby(["last", "next"], as_index=False).sum()

    within = counts.filter("word IS NOT NULL").select("word", "n").mapInPandas(inside, "last int, next int, n long")
    pairs = within.withColumn("begins", F.lit(False)).unionByName(counts.filter("word IS NULL").select("last", "next", "n", F.lit(True).alias("begins")))
    return pairs.groupBy("last", "next", "begins").agg(F.sum("n").alias("n"))


class Ids:
    """The subword ids of the training texts, and what follows what.

    ``ids`` has id, begins and n, at most two rows for each id of the vocabulary.
    ``seen`` are the ids in order, and a model's own ids are their places there,
    with two more for unseen ids (inside a word and at its beginning), the end and the start.
    """

    def __init__(self, ids: pd.DataFrame):
        raw = ids["id"].to_numpy(np.int64)
        self.seen = np.unique(raw)
        n = len(self.seen)
        self.end, self.start, self.size = n + 2, n + 3, n + 4
        self.begins = np.append(np.isin(self.seen, raw[ids["begins"].to_numpy(bool)]), [False, True, True, False])
        self.counts = np.bincount(np.searchsorted(self.seen, raw), ids["n"].to_numpy(np.float64), n)
        followed = min(n, FOLLOWED)
        self.other, self.edge = followed, followed + 1  # the classes of all other ids, and of start and end
        self.classes = np.full(self.size, self.other)
        self.classes[np.argsort(-self.counts, kind="stable")[:followed]] = np.arange(followed)
        self.classes[[self.end, self.start]] = self.edge
        self._place = np.full(int(self.seen.max(initial=-1)) + 2, -1, np.int32)
        self._place[self.seen] = np.arange(n)

    def followers(self, pairs: pd.DataFrame) -> attention.Followers:
        """From the summed ``n`` of classes ``last`` and ``next``."""
        table = np.zeros((self.edge + 1, self.edge + 1))
        table[pairs["last"].to_numpy(np.int64), pairs["next"].to_numpy(np.int64)] = pairs["n"]
        weight = np.append(self.counts, [0.5, 0.5, 1, 0])  # a start follows nothing
        return attention.Followers(self.classes, table, weight / np.bincount(self.classes, weight)[self.classes])

    def places(self, ids: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """A model's ids for raw ones; ``begins`` are the places where a word begins."""
        own = self._place[np.minimum(ids, len(self._place) - 1)]
        unseen = own < 0
        if unseen.any():
            first = np.zeros(len(ids), np.int32)
            first[begins] = 1
            own[unseen] = len(self.seen) + first[unseen]
        return own


def learned_ids(pairs: DataFrame) -> tuple[Ids, attention.Followers]:
    """What all ``id_pairs`` say; no more than two rows an id and ``FOLLOWED`` squared pairs reach the driver."""
    ids = Ids(pairs.filter(F.col("next") != END).groupBy(F.col("next").alias("id"), "begins").agg(F.sum("n").alias("n")).toPandas())
    spark = pairs.sparkSession
    known = pd.DataFrame({"id": np.append(ids.seen, END), "class": np.append(ids.classes[:len(ids.seen)], ids.edge)}).astype("int32")
    classes = F.broadcast(spark.createDataFrame(known, "id int, class int"))  # a row for each id of the vocabulary
    last, next_ = (classes.select(F.col("id").alias(c), F.col("class").alias(f"{c}_class")) for c in ("last", "next"))
    table = pairs.join(last, "last").join(next_, "next").groupBy(F.col("last_class").alias("last"), F.col("next_class").alias("next")).agg(F.sum("n").alias("n"))
    return ids, ids.followers(table.toPandas())


def _spans(batches):
    for rows in batches:
        for text, place in zip(rows["text"], rows["place"]):
            own = words(text or "")
            first = int(place * max(1, len(own) - SPAN_WORDS + 1))
            yield pd.DataFrame({"words": [b" ".join(own[first:first + SPAN_WORDS])], "ends": [first + SPAN_WORDS >= len(own)]})


class Model:
    """Probabilities of words from an attention model over subword ids.

    An id either begins a word or stands inside one.  A word's probability is that
    of its first id among those that begin a word, of its other ids, and that the
    next id begins another word; so all words and the end add up to one.  Ids not
    seen in training share one id of each kind.
    """

    def __init__(self, vocabulary: str, ids: Ids, followers: attention.Followers, spans: list[tuple[bytes, bool]]):
        """``spans`` are words to learn from, and whether their text ends there."""
        self.vocabulary, self.ids = vocabulary, ids
        self.net = attention.Attention(ids.size, followers)
        self.learner = attention.Learner(self.net)
        if spans:
            encode, parts = subwords.ranked_words(vocabulary), []
            for i in range(0, len(spans), 100):  # all words at once would fill the memory
                some = [(span.split(), ended) for span, ended in spans[i:i + 100]]
                (inputs, targets), *_ = self.windows(encode([w for own, _ in some for w in own]), [len(own) for own, _ in some])
                # A span that breaks off has no end to learn.
                last = np.flatnonzero((targets == ids.end).any(1))
                cut = last[~np.array([ended for _, ended in some])]
                targets[cut] = np.where(targets[cut] == ids.end, -1, targets[cut])
                parts.append((inputs, targets))
            self.net.fit(*map(np.concatenate, zip(*parts)), STEPS, learner=self.learner)

    def gradients(self, texts: list[list[bytes]]) -> dict[str, np.ndarray]:
        """What whole texts, given by their words, would change."""
        (inputs, targets), *_ = self.windows(subwords.ranked_words(self.vocabulary)([w for t in texts for w in t]), [len(t) for t in texts])
        return self.net.gradients(inputs, targets)

    def learn(self, docs: DataFrame) -> None:
        """Learn from every whole ``text`` of ``docs``, each once."""
        turn = F.pmod(F.xxhash64("doc_id"), F.lit(TURNS))
        add = lambda a, b: b if a is None else a if b is None else {k: a[k] + b[k] for k in a}
        seen = 0.0
        for i in range(TURNS):
            shared = docs.sparkSession.sparkContext.broadcast(self)

            def sums(batches):
                found = None
                for rows in slices(batches, "text", 400_000):
                    found = add(found, shared.value.gradients([words(t) for t in rows["text"]]))
                if found is not None:
                    yield pd.DataFrame({"sums": [pickle.dumps(found)]})

            parts = docs.filter(turn == i).select("text").mapInPandas(sums, "sums binary")
            found = parts.rdd.map(lambda r: pickle.loads(r["sums"])).treeAggregate(None, add, add)
            if found is not None:
                seen += float(found["n"])
                self.learner.step(found, float(found["n"]) / seen, RATE * (1 - i / TURNS))
            shared.unpersist()

    def __getstate__(self) -> dict:
        return vars(self) | {"learner": None}  # of no use to tasks

    def windows(self, encoded: tuple[np.ndarray, np.ndarray], n_words: list[int]) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        """Inputs and targets for the attention model, all ids, the ids of each word, and which words are ends."""
        ids, of_word = encoded
        ids = self.ids.places(ids, np.cumsum(of_word) - of_word)
        last = np.cumsum(n_words)  # where each text's end comes in, as a word of one id
        ids = np.insert(ids, np.concatenate([[0], np.cumsum(of_word)])[last], self.ids.end)
        of_word = np.insert(of_word, last, 1)
        last = last + np.arange(len(n_words))
        return attention.windows(ids, np.diff(np.cumsum(of_word)[last], prepend=0), self.ids.start), ids, of_word, last

    def log10(self, encoded: tuple[np.ndarray, np.ndarray], n_words: list[int]) -> np.ndarray:
        """log10 probability of every word and, after each text's words, of its end.

        ``encoded`` has the raw ids of all texts' words and the number of ids of each word.
        """
        (inputs, targets), ids, of_word, last = self.windows(encoded, n_words)
        n, stops = len(self.ids.seen), np.cumsum(of_word)
        scores, begins = (x[targets >= 0].astype(np.float64) for x in self.net.log10(inputs, targets, self.ids.begins))
        scores[(ids == n) | (ids == n + 1)] -= np.log10(UNSEEN_IDS)
        of_words = np.add.reduceat(scores, stops - of_word) - begins[stops - of_word]
        inside = np.ones(len(stops), bool)
        inside[last] = False
        of_words[inside] += begins[stops[inside]]
        return of_words


def score(docs: DataFrame, vocabulary: str, training: F.Column) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of each row of ``docs``.

    ``vocabulary`` is a byte-level rank file; ``training`` tells which rows to learn from.
    ``base_score`` takes each token's smoothed share of the training tokens instead.
    """
    docs = docs.select("doc_id", "text", training.alias("training"))
    learned = docs.filter("training")
    counted = checkpointed(text_counts(learned, vocabulary))
    counts = counted.filter("word IS NOT NULL").select("word", "n")
    n_docs = learned.count()
    n_words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = n_words + n_docs, distinct + (n_docs > 0)

    drawn = lambda use, size: F.pmod(F.xxhash64("doc_id", "text", F.lit(use)), F.lit(size))
    sample = learned.filter(drawn("sample", 1 << 40) < F.lit(int((1 << 40) * min(1.0, SAMPLE / max(1, n_docs))))) \
        .select("text", (drawn("place", 1 << 20) / (1 << 20)).alias("place")).mapInPandas(_spans, "words binary, ends boolean")
    model = Model(vocabulary, *learned_ids(checkpointed(id_pairs(counted, vocabulary))), sorted((bytes(r[0]), r[1]) for r in sample.collect()))
    model.learn(learned)
    frequent = {w.encode(): n for w, n in counts.filter(F.col("n") >= F.lit(max(float(RARE), FREQUENT * total))).toPandas().itertuples(index=False)}
    shared = docs.sparkSession.sparkContext.broadcast((model, frequent))
    smoothed = total + 0.1 * (kinds + 1)

    def score_rows(batches):
        import xxhash

        model, frequent = shared.value
        encode, seen_by_number, hashes = subwords.ranked_words(vocabulary), np.zeros(0), np.zeros(0, np.int64)
        row = TaskContext.get().partitionId() << 36
        for rows in slices(batches, "text", 400_000):
            if encode.full(REMEMBERED):
                encode.room(REMEMBERED)
                seen_by_number, hashes = np.zeros(0), np.zeros(0, np.int64)
            texts = [words(t) for t in rows["text"]]
            n = np.array([len(t) + 1 for t in texts], np.int64)
            at = encode.numbers([w for t in texts for w in t])
            new = encode.words[len(seen_by_number):]
            seen_by_number = np.append(seen_by_number, np.fromiter((frequent.get(w, 0) for w in new), np.float64, len(new)))
            hashes = np.append(hashes, np.fromiter(map(xxhash.xxh64_intdigest, new), np.uint64, len(new)).view(np.int64))
            attended = model.log10(encode.ids(at), n - 1) + np.log10(WEIGHT)
            first = np.cumsum(n) - n
            at = np.insert(at, np.cumsum(n - 1), -1)
            seen = np.where(at < 0, n_docs, np.append(seen_by_number, 0)[at])
            rare = (seen == 0) & (at >= 0)
            after_rare = np.insert(rare[:-1], 0, False)  # what such a token adds to the score comes with the word before it
            with np.errstate(divide="ignore"):
                base = np.where(rare, 0, np.log10((seen + 0.1) / smoothed))
                mixed = np.where(rare, attended, np.log10(np.exp(attended * np.log(10)) + seen * ((1 - WEIGHT) / max(1, total))))
            ids = row + np.arange(len(rows))
            row += len(rows)
            whole = pd.DataFrame({
                "row": ids, "doc_id": rows["doc_id"].astype("Int64").to_numpy(), "word": [f" {i}" for i in ids], "n_tokens": n,
                "n_known": np.add.reduceat((seen > 0).astype(np.int64), first), "base": np.add.reduceat(base, first),
                "score": np.add.reduceat(np.where(rare | after_rare, 0, mixed), first),
                "attended": None, "next": None, "next_score": None, "learned": None,
            })
            yield whole
            rare = np.flatnonzero(rare)
            names, which = np.unique(at[rare], return_inverse=True)
            names = np.array([encode.words[i].decode("utf-8", "replace") for i in names], object)
            yield pd.DataFrame({
                "row": np.repeat(ids, n)[rare], "doc_id": pd.array([None] * len(rare), "Int64"), "word": pd.Series(names[which], dtype=object),
                "n_tokens": 0, "n_known": 0, "base": 0.0, "score": 0.0,
                "attended": np.where(after_rare, np.nan, attended)[rare], "next": np.append(hashes, 0)[at[rare + 1]], "next_score": mixed[rare + 1],
                "learned": np.repeat(rows["training"].to_numpy(np.int64), n)[rare],
            })

    # A document's own row has a key with a space, which no word has: it meets no count and lands anywhere.
    scored = docs.mapInPandas(score_rows, "row long, doc_id long, word string, n_tokens long, n_known long, base double, score double, attended double, next long, next_score double, learned long")
    rare, n = F.col("next_score").isNotNull(), F.coalesce(F.col("n"), F.lit(0))
    # A very long word's own probability may be too small for a double, so it is only raised where a share is added.
    own = F.when(n > 0, F.log10(F.pow(F.lit(10.0), "attended") + n * F.lit((1 - WEIGHT) / max(1, total)))).otherwise(F.col("attended"))
    # How often the next token followed this word elsewhere, of the times that this word stands elsewhere.
    followed = F.sum("learned").over(Window.partitionBy("word", "next")) - F.col("learned")
    elsewhere = n - F.col("learned")
    next_ = F.when(elsewhere <= 0, F.col("next_score")) \
        .when(followed == 0, F.col("next_score") + F.lit(np.log10(1 - RECALL))) \
        .otherwise(F.log10(F.lit(RECALL) * followed / elsewhere + F.lit(1 - RECALL) * F.pow(F.lit(10.0), "next_score")))
    return scored.join(counts, "word", "left").select(
        "row", "doc_id", "n_tokens",
        (F.col("n_known") + F.when(rare & (n > 0), 1).otherwise(0)).alias("n_known"),
        (F.col("base") + F.when(rare, F.log10((n + 0.1) / F.lit(smoothed))).otherwise(0.0)).alias("base"),
        (F.col("score") + F.when(F.col("attended").isNotNull(), own).otherwise(0.0) + F.when(rare, next_).otherwise(0.0)).alias("score"),
    ).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), F.sum("base").alias("base_score"), F.sum("score").alias("score"),
    ).drop("row")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning from nine tenths of them; the last tenth is held out."""
    docs = documents(spark, folder)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    scores = score(docs, vocabulary, remainder("doc_id", 10) != 0)
    return scores.select("doc_id", (remainder("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
