"""Each text operator against a plain reading of small made-up rows, odd ones included."""

import collections
import itertools
import os
import random
import re
import struct
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordergate.llm import (attention, exact_dedup, languages, lm_scoring, mixing, packing, preferences, quality_classifier, quality_rules, simhash, subwords,
                           warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = "ka lo mi ten sur pa rel do ni vash or ble qu ent".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n):
    """Invented words; no real text."""
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(SYLLABLES, draw.integers(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    texts = [prose(i, 30 + 9 * i) for i in range(60)]
    texts += ["z" * 9000, None, "", " \t\n", "one", "one two", texts[3], texts[3], texts[5] + " more", texts[9].upper(), prose(99, 9000),
              "a b c d e f\na b c d e f\n \n$$ ## " * 6, "été naïve 漢字 🙂  x　y " * 9]
    out = [(i, t, ["en", "de", None][i % 3], ["s0", "s0", "s1", None][i % 4], len(t or "")) for i, t in enumerate(texts)]
    return [*out, out[4], out[5], (None, texts[7], None, None, 1), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).withColumn("digest", F.lit("own")).withColumn("row", F.lit(1)).withColumn("n_words", F.lit(-1)).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_quality_rules_match_a_plain_reading(docs, rows, empty):
    def measure(text):
        text = text or ""
        words = WORD.findall(text)
        places = collections.defaultdict(list)
        for i in range(len(words) - 4):
            places[tuple(words[i:i + 5])].append(i)
        repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)

    ledger = quality_rules.ledger(docs)
    got = ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", quality_rules.passes("base-1")).collect()
    key = lambda r: tuple((x is None, x) for x in r)
    want = [(r[0], *(m := measure(r[1])), m[0] >= 10 and 100 * m[4] <= 20 * m[0]) for r in rows]
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    added = {r["rule"]: r for r in quality_rules.ablation(ledger, "base-1").collect()}
    assert added["too_few_words"]["failed"] == sum(measure(r[1])[0] < 10 for r in rows)
    assert quality_rules.ledger(empty).count() == 0


def test_line_rules_and_ablation_match_a_plain_reading(spark, docs, rows):
    odd = ["- a\n* b\n • c\n", "one two three...\nfour five… \nsix ... seven\n...", "1 2 3 4 5 6 7 8 9 ten 11 12", "...\n" * 12, None, ""]
    texts = [r[1] for r in rows] + odd
    ledger = quality_rules.ledger(docs.select("text").union(spark.createDataFrame([(t,) for t in odd], "text string")))

    def measure(text):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        return (sum(any(c.isalpha() for c in w) for w in words), sum(x.strip().endswith(("...", "…")) for x in lines), sum(x.strip()[0] in "-*•‣◦" for x in lines))

    columns = ["n_letter_words", "n_cut_lines", "n_bullet_lines"]
    got = ledger.select(*columns, "failed_rules").collect()
    assert sorted(tuple(r)[:3] for r in got) == sorted(map(measure, texts))
    bits = {rule: quality_rules.mask((rule,)) for rule in quality_rules.POLICIES["web-2"]}
    want = {(rule, sum(r["failed_rules"] & bit > 0 for r in got), sum(r["failed_rules"] == bit for r in got)) for rule, bit in bits.items()}
    assert set(map(tuple, quality_rules.ablation(ledger, "web-2").collect())) == want
    assert all(any(r["failed_rules"] & bits[rule] for r in got) for rule in ("few_letters", "cut_off_lines", "bullet_lines"))


def test_exact_copies(docs, rows, empty, monkeypatch):
    monkeypatch.setattr(exact_dedup, "COUNTERS", 3)
    size = collections.Counter(r[1] or "" for r in rows)
    last = {}
    for r in rows:
        if last.get(r[1] or "") is None or (r[0] is not None and r[0] > last[r[1] or ""]):
            last[r[1] or ""] = r[0]
    got = exact_dedup.groups(docs).collect()
    assert sorted((g["group_size"], g["keep_id"]) for g in got) == sorted((size[r[1] or ""], last[r[1] or ""]) for r in rows)
    assert sum(g["kept"] for g in got) == len(size)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r["text"] or "", r["doc_id"]) for r in kept.collect()) == sorted(last.items())
    assert exact_dedup.groups(empty).count() == exact_dedup.drop_copies(empty).count() == 0


def test_summaries_keep_every_frequent_digest(monkeypatch):
    import pandas as pd

    monkeypatch.setattr(exact_dedup, "COUNTERS", 9)
    draw = np.random.default_rng(0)
    values = np.where(draw.random(5000) < 0.3, "hot", draw.integers(0, 3000, 5000).astype(str))
    (found,) = exact_dedup._summary(pd.DataFrame({"digest": x}) for x in np.array_split(values, 7))
    assert len(found) <= 9 and "hot" in set(found["digest"])


def plain_fingerprint(text):
    import xxhash

    words = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_all_pairs(spark, docs, rows, empty, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 4)
    prints = [(r[0], plain_fingerprint(r[1])) for r in rows]
    component = list(range(len(rows)))
    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 3 and component[i] != component[j]:
                component = [component[j] if c == component[i] else c for c in component]
    least = collections.defaultdict(lambda: 1 << 60)
    for (doc_id, _), c in zip(prints, component):
        least[c] = min(least[c], 1 << 60 if doc_id is None else doc_id)
    want = [(-1 if d is None else d, f"{f:016x}", least[c]) for (d, f), c in zip(prints, component)]
    got = [(-1 if r["doc_id"] is None else r["doc_id"], r["fingerprint"], r["component_id"]) for r in simhash.near_copies(docs).collect()]
    assert sorted(got) == sorted(want)
    assert simhash.drop_near_copies(docs).columns == docs.columns
    assert simhash.near_copies(empty).count() == simhash.drop_near_copies(empty).count() == 0


@pytest.mark.parametrize("part", [10_000, 50])
def test_links_connect_what_all_pairs_connect(spark, part, monkeypatch):
    """Fingerprints in dense groups, chains and alone, with large tries cut into parts."""
    from ordergate.llm import components

    monkeypatch.setattr(simhash, "PART", part)
    draw = np.random.default_rng(1)
    keys = set()
    for centre in draw.integers(0, 1 << 63, 40):
        key = int(centre)
        for _ in range(20):
            keys.add(key)
            key ^= sum(1 << int(b) for b in draw.integers(0, 64, draw.integers(1, 5)))
    keys = np.array(sorted(keys), np.uint64).view(np.int64)
    near = np.bitwise_count((keys[:, None] ^ keys).view(np.uint64)) <= 3
    low = np.arange(len(keys))
    for _ in range(len(keys)):
        new = np.where(near, low, len(keys)).min(1)
        if (new == low).all():
            break
        low = new
    found = components.roots(simhash.links(spark.createDataFrame([(int(k),) for k in keys], "fingerprint long")))
    root = {r["node"]: r["root"] for r in found.collect()}
    groups = lambda names: sorted(map(sorted, (lambda by: [by[n].append(int(k)) or by for n, k in zip(names, keys)][-1])(collections.defaultdict(list)).values()))
    assert groups([root.get(int(k), int(k)) for k in keys]) == groups(low)


def test_packing_round_trip(docs, rows, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    want = collections.Counter()
    for r in rows:
        ids = [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start:start + 4096]
            want[r[0], piece, start, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))] += 1
    got = packing.pack_texts(docs, path).collect()
    assert collections.Counter(tuple(r)[:5] for r in got) == want
    sequences = collections.defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) <= -(-sum(r["length"] for r in got) // 4096) + 1
    assert packing.pack_texts(empty, path).count() == 0


def test_search_empties_bins():
    lengths = np.array([6, 6, 4, 4, 5, 3, 2])  # 30 in all: three bins of 10 are enough
    of = packing.search(lengths, np.array([0, 1, 2, 2, 3, 3, 3]), 10)
    assert len(set(of)) == 3 and np.bincount(of, lengths).max() == 10
    draw = np.random.default_rng(2)
    for _ in range(20):
        lengths = draw.integers(1, 60, 80)
        start = packing.best_fit(lengths, 100)
        of = packing.search(lengths, draw.permutation(len(lengths)), 100)
        assert np.bincount(start, lengths).max() <= 100 and np.bincount(of, lengths).max() <= 100
        assert len(set(of)) <= -(-lengths.sum() // 100) + 1


def test_search_leaves_no_exchange():
    def exchange(lengths, of, capacity):
        """An exchange of up to two documents, but not two for two, towards the fuller of two underfull bins."""
        bins = {b: lengths[of == b].tolist() for b in set(of.tolist())}
        offers = {b: [(0, 0)] + [(x, 1) for x in own] + [(x + y, 2) for x, y in itertools.combinations(own, 2)] for b, own in bins.items()}
        fill = {b: sum(own) for b, own in bins.items()}
        for giver, taker in itertools.permutations((b for b in bins if fill[b] < capacity), 2):
            for (give, n), (back, m) in itertools.product(offers[giver], offers[taker]):
                if n and n + m < 4 and 0 < give - back <= capacity - fill[taker] and give - back + fill[taker] > fill[giver]:
                    return giver, taker, give, back

    draw = np.random.default_rng(8)
    for i in range(300):
        capacity = int(draw.integers(5, 60))
        lengths = draw.integers(1, draw.integers(2, capacity + 2), draw.integers(1, 30))
        start = packing.best_fit(lengths, capacity) if i % 2 else np.arange(len(lengths))
        assert exchange(lengths, packing.search(lengths, start, capacity), capacity) is None, (lengths, capacity)


def test_packing_joins_what_shards_leave(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD", 20)
    lengths = np.random.default_rng(3).integers(1, 40, 400)
    placed = packing.pack(spark.createDataFrame([(int(n),) for n in lengths], "length long"), 100)
    assert placed.select("sequence_id").distinct().count() <= -(-lengths.sum() // 100) + 1
    halves = packing.pack(spark.createDataFrame([(51 + i % 9,) for i in range(90)], "length long"), 100)  # no two fit together
    assert halves.select("sequence_id").distinct().count() == halves.count() == 90


def test_budget_goes_to_siblings_first(spark):
    leaves = [("a", "x", "1", 10.0), ("a", "x", "2", 500.0), ("a", "y", "1", 30.0), ("b", "x", "1", 1000.0)]
    leaves = spark.createDataFrame(leaves, "domain string, lang string, source string, capacity double")
    got = {tuple(r)[:3]: round(r["budget"], 6) for r in mixing.share_budget(leaves, 400, {"domain": {"b": 3.0}}).select("domain", "lang", "source", "budget").collect()}
    # a gets 100: y would get 50 and can use 30; x gets its 20, and there source 2 what source 1 lacks.
    assert got == {("a", "x", "1"): 10, ("a", "x", "2"): 60, ("a", "y", "1"): 30, ("b", "x", "1"): 300}
    full = mixing.share_budget(leaves, 10_000, {}).agg(F.sum("budget")).first()[0]
    assert full == 1540


def test_mixing_takes_prefixes_of_seeded_epochs(docs, rows, empty, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET", 4)
    price = lambda t: max(1, len(re.findall(r"[^ \t-\r]+", t or "")))
    total = sum(price(r[1]) for r in rows)
    got = mixing.mix(docs, weights={}, share=0.6, max_epochs=3)
    assert set(docs.columns) <= set(got.columns)
    taken = got.collect()
    assert all(r["n_tokens"] == price(r["text"]) and 1 <= r["epoch"] <= 3 for r in taken)
    assert 0.3 * total < sum(r["n_tokens"] for r in taken) <= 0.6 * total + 1e-6
    epochs = collections.defaultdict(set)
    for r in taken:
        epochs[r["doc_id"]].add(r["epoch"])
    assert all(e == set(range(1, max(e) + 1)) for e in epochs.values())
    assert sorted(map(str, (r["doc_id"] for r in taken))) == sorted(map(str, (r["doc_id"] for r in mixing.mix(docs.repartition(5), weights={}, share=0.6, max_epochs=3).collect())))
    assert mixing.mix(docs, weights={}, share=1.0, max_epochs=1).count() == len(rows)
    assert mixing.mix(empty).count() == 0


def test_preference_pairs(spark):
    """Made-up chat turns."""
    turns = [
        (1, "chosen", 0, "user", "hi"), (1, "chosen", 1, "assistant", "yes"), (1, "rejected", 0, "user", "hi"), (1, "rejected", 1, "assistant", "no"), (1, "rejected", 1, "assistant", "no"),
        (2, "chosen", 0, None, None), (2, "rejected", 0, "user", ""), (2, "rejected", 1, "user", "more"),
        (3, "chosen", 0, "user", "alone"), (None, "rejected", 0, "system", "x"),
    ]
    pairs = {r["pair_id"]: r for r in preferences.format_pairs(spark.createDataFrame(turns, "pair_id int, side string, turn int, role string, text string").withColumn("prompt", F.lit(0))).collect()}
    assert pairs[1]["n_shared"] == 1 and pairs[1]["prompt"] == "<|im_start|>user\nhi<|im_end|>\n"
    assert [tuple(s) for s in pairs[1]["chosen"]] == [("<|im_start|>assistant\n", False), ("yes<|im_end|>\n", True)]
    assert [tuple(s) for s in pairs[1]["rejected"]] == [("<|im_start|>assistant\n", False), ("no<|im_end|>\n", True)]
    assert pairs[2]["n_shared"] == 1 and pairs[2]["chosen"] == [] and pairs[2]["rejected"][0]["text"] == "<|im_start|>user\nmore<|im_end|>\n"
    assert pairs[3]["n_shared"] == 0 and pairs[3]["prompt"] == "" and pairs[3]["rejected"] == [] and len(pairs) == 4


def test_turns_without_a_pair_stay_apart(spark):
    """Made-up chat turns."""
    turns = [(None, "chosen", 0, "user", "a"), (None, "chosen", 0, "user", "a"), (None, "rejected", 1, "assistant", "b"), (None, None, 2, "user", "c"), (1, "chosen", 0, "user", "d")]
    pairs = preferences.format_pairs(spark.createDataFrame(turns, "pair_id int, side string, turn int, role string, text string")).collect()
    text = lambda side: "".join(s["text"] for s in side)
    a, b, d = (f"<|im_start|>{role}\n{t}<|im_end|>\n" for role, t in (("user", "a"), ("assistant", "b"), ("user", "d")))
    assert sorted((r["pair_id"] or 0, r["n_shared"], r["prompt"], text(r["chosen"]), text(r["rejected"])) for r in pairs) == [
        (0, 0, "", "", ""), (0, 0, "", "", b), (0, 0, "", a, ""), (0, 0, "", a, ""), (1, 0, "", d, "")]


def test_languages(spark, docs, empty):
    """Two invented languages; mixed texts name both."""
    draw = np.random.default_rng(4)
    say = {"aa": lambda n: " ".join("".join(draw.choice(["ka", "lo", "mi"], 3)) for _ in range(n)), "bb": lambda n: " ".join("".join(draw.choice(["tusch", "erb", "öng"], 3)) for _ in range(n))}
    known = spark.createDataFrame([(i, say[lang](50), lang) for i, lang in enumerate(["aa", "bb"] * 20)], "doc_id long, text string, lang string")
    model = languages.learn(known)
    tests = [(1, say["aa"](30), None), (2, say["bb"](3), "aa"), (3, say["aa"](60) + " " + say["bb"](30), None), (4, None, "aa"), (5, " 12 ½ ² -- ", "aa"), (None, say["bb"](9), None)]
    got = {r["doc_id"]: r for r in languages.predict(spark.createDataFrame(tests, "doc_id long, text string, lang string"), model).collect()}
    assert [got[i]["lang_pred"] for i in (1, 2, 3, 4, 5, None)] == ["aa", "bb", "aa", "und", "und", "bb"]
    shares = {x["lang"]: x["share"] for x in got[3]["langs"]}
    assert abs(shares["aa"] - 2 / 3) < 0.05 and len(got[1]["langs"]) == 1 and all(0 <= r["score"] <= 1 for r in got.values())
    assert languages.predict(docs, languages.learn(empty)).filter("lang_pred <> 'und'").count() == 0
    assert languages.predict(empty, model).count() == 0


def test_quality_classifier(spark, docs, empty):
    """Bad texts hold one of two made-up marker words; most of them come from one site."""
    text = lambda i: prose(i, 40) + (" zorg" if i % 4 == 0 else " blimp" if i % 4 == 1 and i % 3 == 0 else "")
    bad = lambda i: i % 4 == 0 or i % 4 == 1 and i % 3 == 0
    made = [(i, text(i), int(not bad(i)), "poor" if bad(i) == (i % 7 < 5) else "fine") for i in range(600)]
    labelled = spark.createDataFrame(made, "doc_id long, text string, good int, site string")
    model = quality_classifier.fit(labelled.filter("doc_id < 400"))
    got = {r["doc_id"]: r for r in quality_classifier.judge(labelled, model, F.col("site"), F.lit("x")).collect()}
    right = [got[i]["kept"] == (not bad(i)) for i in range(400, 600)]
    assert np.mean(right) > 0.97
    assert got[0]["site"] == "poor" and got[1]["site"] == "fine" and got[0]["site_share"] < got[1]["site_share"]
    assert quality_classifier.judge(docs, model, F.col("source"), F.col("lang")).count() == docs.count()
    assert quality_classifier.judge(empty, quality_classifier.fit(labelled.limit(0)), F.col("source"), F.col("lang")).count() == 0


def test_site_shares_leave_out_the_document_itself(spark):
    """Shares against a plain reading; the classifier knows one made-up word."""
    model = quality_classifier.fit(spark.createDataFrame([], "doc_id long, text string, good int"))
    model.weights = {"zorg": -2.0}
    rows = [(i, "zorg" if i % 3 == 0 or i % 5 == 0 and i > 20 else "fine", f"s{i % 7 // 2}", f"p{i % 2}") for i in range(60)] + [(99, "zorg", "alone", "p0")]
    got = quality_classifier.judge(spark.createDataFrame(rows, "doc_id long, text string, site string, section string"), model, F.col("site"), F.col("section")).collect()
    chance = {i: 1 / (1 + np.exp(2.0 * (text == "zorg") - model.bias)) for i, text, _, _ in rows}
    total = np.mean(list(chance.values()))

    def strength(groups):
        above = sum(len(g) * (np.mean(g) - parent) ** 2 - parent * (1 - parent) for g, parent in groups)
        spread = np.mean([parent * (1 - parent) for _, parent in groups])
        return max(1.0, spread / max(1e-6, above / sum(len(g) for g, _ in groups)) - 1)

    of = lambda *key: [chance[r[0]] for r in rows if r[2:2 + len(key)] == key]
    by_all = strength([(of(s), total) for s in {r[2] for r in rows}])
    whole = {s: (sum(of(s)) + by_all * total) / (len(of(s)) + by_all) for s in {r[2] for r in rows}}
    by_site = strength([(of(*k), whole[k[0]]) for k in {r[2:] for r in rows}])
    for r in got:
        own, site, section = chance[r["doc_id"]], of(r["site"]), of(r["site"], r["section"])
        share = (sum(site) - own + by_all * total) / (len(site) - 1 + by_all)
        assert np.isclose(r["site_share"], share)
        assert np.isclose(r["section_share"], (sum(section) - own + by_site * share) / (len(section) - 1 + by_site))
    assert np.isclose(next(r for r in got if r["doc_id"] == 99)["section_share"], total)


def test_archives_are_cut_by_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 2_000)
    pages = spark.createDataFrame([(i, "u", prose(i, 40)) for i in range(600)], "page_id long, url string, html string").coalesce(1)
    warc.write(pages, f"{scratch}/cut")
    assert sum(f.startswith("part-") for f in os.listdir(f"{scratch}/cut")) > 30
    assert warc.read(spark, f"{scratch}/cut").count() == 600


def test_archives_round_trip(spark, scratch, empty):
    import hashlib

    import zstandard

    html = [prose(i, 300) for i in range(50)]
    pages = [(i, f"http://a.example/{i}", t) for i, t in enumerate(html)]
    pages += [(60, None, html[3]), (61, "http://b.example/\r\nx: y", html[3]), (62, "u", None), (63, "u", ""), (64, "u", "short"), (65, "u", "short"), (-7, "u", "é\r\n\r\n" * 400)]
    folder = f"{scratch}/archives"
    warc.write(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), folder)
    got = {r["page_id"]: r for r in warc.read(spark, folder).collect()}
    assert len(got) == len(pages)
    for page_id, _, text in pages:
        payload = (text or "").encode()
        row = got[page_id]
        assert row["payload_bytes"] == len(payload) and row["payload_digest"] == hashlib.sha1(payload).hexdigest()
        revisit = page_id in (3, 60)
        assert row["record_type"] == ("revisit" if revisit else "response") and row["refers_to"] == (61 if revisit else None)
        assert row["payload"] == (None if revisit else payload)
    archive = next(open(os.path.join(folder, f), "rb").read() for f in sorted(os.listdir(folder)) if f.startswith("part-"))
    assert archive[:4] == b"\x5d\x2a\x4d\x18"
    size, = struct.unpack("<I", archive[4:8])
    if size:
        assert zstandard.ZstdCompressionDict(archive[8:8 + size]).dict_id()


def test_pages_without_an_id_are_archived(spark, scratch):
    copy, big = prose(1, 300), (1 << 62) + 1
    pages = [(None, "http://a.example/", copy), (None, None, copy), (None, None, None), (big, "http://b.example/", copy), (big + 1, "u", copy)]
    warc.write(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{scratch}/no-ids")
    got = warc.read(spark, f"{scratch}/no-ids").collect()
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(((r["page_id"], r["refers_to"], r["payload"]) for r in got), key=key) == sorted(
        [(None, None, copy.encode()), (None, None, copy.encode()), (None, None, b""), (big, big + 1, None), (big + 1, None, copy.encode())], key=key)


def test_pages_that_share_an_id_keep_their_own_payloads(spark, scratch):
    a, b, c = (prose(i, 300) for i in range(3))
    pages = [(1, a), (1, b), (1, c), (2, a), (3, b)]
    warc.write(spark.createDataFrame(pages, "page_id long, html string").withColumn("url", F.lit("u")), f"{scratch}/shared-ids")
    got = [(r["page_id"], r["refers_to"] or 0, bytes(r["payload"] or b"").decode()) for r in warc.read(spark, f"{scratch}/shared-ids").collect()]
    assert sorted(got) == sorted([(1, 2, ""), (1, 3, ""), (1, 0, c), (2, 0, a), (3, 0, b)])


def test_windows_score_each_token_once():
    lengths = np.array([1, 16, 17, 50])
    ids = np.arange(lengths.sum())
    inputs, targets = attention.windows(ids, lengths, 99)
    assert targets[targets >= 0].tolist() == ids.tolist()
    before = inputs[:, attention.SPAN:]
    starts = set((np.cumsum(lengths) - lengths).tolist())
    assert all(b == (99 if t in starts else t - 1) for b, t in zip(before[targets >= 0], targets[targets >= 0]))


def test_attention_learns_from_the_ids_before_only():
    ids = np.tile([0, 1, 2, 0, 2, 1], 400)
    inputs, targets = attention.windows(ids, np.array([60] * 40), 3)
    model = attention.Attention(4).fit(inputs, targets, 400, batch=40, rate=0.02)
    any_id = np.ones(4, bool)
    score, whole = model.log10(inputs, targets, any_id)
    assert np.allclose(whole, 0, atol=1e-4)
    assert score[targets >= 0].mean() > np.log10(1 / 3) / 2  # the next id needs more than the last one
    later = inputs.copy()
    later[:, -1] = 0
    assert np.allclose(model.log10(later, targets, any_id)[0][:, :-1], score[:, :-1])
    every = np.stack([model.log10(inputs[:5], np.full((5, attention.SPAN), i), any_id)[0] for i in range(4)])
    assert np.allclose((10 ** every).sum(0), 1, atol=1e-4)


def test_word_ids_are_the_tokenizers(monkeypatch):
    monkeypatch.setattr(subwords, "CACHE_WORDS", 7)
    words = subwords.WordIds(lambda unknown: [[len(w)] * len(w) for w in unknown])
    ids, lengths = words(b"a bb a ccc".split())
    assert ids.tolist() == [1, 2, 2, 1, 3, 3, 3] and lengths.tolist() == [1, 2, 1, 3]
    for i in range(5):
        assert words([b"w%d" % i, b"dddd", b"x%d" % i])[1].tolist() == [2, 4, 2]


def plain_ids(texts, encode):
    """The ids of the texts and their followers, counted pair by pair."""
    pairs = collections.Counter()
    for text in texts:
        last = lm_scoring.START
        for word in text.split():
            for i, id_ in enumerate(encode([word])[0].tolist()):
                pairs[last, id_, i == 0] += 1
                last = id_
        pairs[last, lm_scoring.END, True] += 1
    ids = lm_scoring.Ids(pd.DataFrame([(b, begins, n) for (_, b, begins), n in pairs.items() if b != lm_scoring.END], columns=["id", "begins", "n"]))
    class_ = lambda i: ids.edge if i < 0 else ids.classes[np.searchsorted(ids.seen, i)]
    table = collections.Counter()
    for (a, b, _), n in pairs.items():
        table[class_(a), class_(b)] += n
    return ids, ids.followers(pd.DataFrame([(*k, n) for k, n in table.items()], columns=["last", "next", "n"]))


def test_words_and_the_end_add_up_to_one(monkeypatch):
    """Over words of two letters, a and b, whose first letter has other ids than those inside."""
    encode = subwords.WordIds(lambda words: [[2 * (i > 0) + (c == "b") for i, c in enumerate(w)] for w in words])
    monkeypatch.setattr(subwords, "ranked_words", lambda vocabulary: encode)
    monkeypatch.setattr(lm_scoring, "STEPS", 60)
    monkeypatch.setattr(lm_scoring, "FOLLOWED", 2)  # so that two ids share a class
    spans = [(b"a ab b ba", True), (b"b a aab b", True), (b"", True), (b"ab a", False)] * 20
    model = lm_scoring.Model("", *plain_ids([text for text, _ in spans], encode), spans)
    words = [bytes(97 + (i >> k & 1) for k in range(n)) for n in range(1, 13) for i in range(1 << n)]
    score = lambda texts: model.log10(encode([w for t in texts for w in t]), [len(t) for t in texts])
    for before in ([], [b"ab"]):
        after = score([[*before, w] for w in words]).reshape(len(words), -1)[:, len(before)]
        total = (10 ** after).sum() + 10 ** score([before])[-1]
        assert 0.97 < total < 1.001


def test_the_model_learns_from_texts_outside_the_sample(spark, monkeypatch):
    """The fit sees no words of the other script, so what the model knows of them comes from counting all texts."""
    monkeypatch.setattr(lm_scoring, "STEPS", 60)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encode = subwords.ranked_words(vocabulary)
    texts = [f"{prose(i, 3)} " + "漢字 naïve " * 60 for i in range(90)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    ids, followers = lm_scoring.learned_ids(lm_scoring.id_pairs(lm_scoring.text_counts(docs, vocabulary), vocabulary))
    plain, plain_followers = plain_ids([t.lower().encode() for t in texts], encode)
    assert (ids.seen == plain.seen).all() and (ids.begins == plain.begins).all() and np.allclose(followers.table, plain_followers.table)

    words = ["漢字".encode(), "naïve".encode()] * 20
    spans = [(prose(i, 60).encode(), True) for i in range(20)]
    unordered = ids.followers(pd.DataFrame({"last": [], "next": [], "n": []}))
    known, less = (lm_scoring.Model(vocabulary, ids, f, spans).log10(encode(words), [40]).sum() for f in (followers, unordered))
    assert known > less + 10


def test_attention_learns_from_every_whole_text(spark, monkeypatch):
    """What the experts are expected to have given is that of all texts, long ones and those without an id included."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    texts = [prose(i, 40) for i in range(30)] + [prose(50, 2000), "", None]
    ids, followers = plain_ids([(t or "").encode() for t in texts], subwords.ranked_words(vocabulary))
    model = lm_scoring.Model(vocabulary, ids, followers, [])
    monkeypatch.setattr(lm_scoring, "TURNS", 1)
    want, before = model.gradients([(t or "").encode().split() for t in texts]), model.net.p["query"].copy()
    assert want["n"] == ids.counts.sum() + len(texts)
    model.learn(spark.createDataFrame([(i if i % 7 else None, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4))
    assert np.allclose(model.learner.expected, want["experts"] / want["n"], atol=1e-6)
    assert not np.allclose(model.net.p["query"], before)


def test_scores_tell_the_order_of_words_whatever_the_partitions(spark, monkeypatch):
    """Held-out texts that repeat passages of training texts, and the same texts with their words shuffled."""
    monkeypatch.setattr(lm_scoring, "STEPS", 60)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    draw = random.Random(3)
    learned = [prose(i, 120).split() for i in range(60)]
    held = [x[20:100] for x in learned[:20]]
    rows = [(i, " ".join(x)) for i, x in enumerate([*learned, *held, *(draw.sample(x, len(x)) for x in held)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [sorted(lm_scoring.score(docs.repartition(n), vocabulary, F.col("doc_id") < 60).select("doc_id", "score").collect()) for n in (1, 5)]
    assert np.allclose([r["score"] for r in got[0]], [r["score"] for r in got[1]], atol=1e-3)
    in_order, shuffled = (np.array([r["score"] for r in got[0][a:a + 20]]) for a in (60, 80))
    assert (in_order > shuffled + 8).all()


def test_scores_match_a_plain_reading_of_the_base(spark, docs, rows, empty, monkeypatch):
    monkeypatch.setattr(lm_scoring, "STEPS", 30)
    monkeypatch.setattr(lm_scoring, "FREQUENT", 2e-3)
    monkeypatch.setattr(lm_scoring, "RARE", 2)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    low = {i: i + 32 for i in range(65, 91)}
    words = [WORD.findall((r[1] or "").translate(low)) for r in rows]
    learned = [r[0] is not None and r[0] % 4 != 0 for r in rows]
    counts = collections.Counter(w for x, known in zip(words, learned) if known for w in [*x, " end"])
    n, kinds = sum(counts.values()), len(counts)
    base = lambda x: sum(np.log10((counts[w] + 0.1) / (n + 0.1 * (kinds + 1))) for w in [*x, " end"])
    want = sorted((len(x) + 1, sum(counts[w] > 0 for w in [*x, " end"]), round(base(x), 4)) for x in words)
    got = lm_scoring.score(docs, vocabulary, F.coalesce(F.col("doc_id") % 4 != 0, F.lit(False))).collect()
    assert [(a, b) for a, b, _ in want] == [(r["n_tokens"], r["n_known"]) for r in sorted(got, key=lambda r: (r["n_tokens"], r["n_known"], round(r["base_score"], 4)))]
    assert np.allclose([w[2] for w in want], [r["base_score"] for r in sorted(got, key=lambda r: (r["n_tokens"], r["n_known"], round(r["base_score"], 4)))], atol=1e-3)
    assert all(r["train_tokens"] == n and r["score"] < 0 for r in got)
    assert min(r["score"] for r in got if r["n_tokens"] == 2) < -400  # a word too unlikely for a double
    assert lm_scoring.score(empty, vocabulary, F.lit(True)).count() == 0
