"""The corpus pipeline over small made-up documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_over_made_up_documents(spark, scratch):
    draw = np.random.default_rng(5)
    text = lambda n: " ".join("".join(draw.choice(["ka", "lo", "mi", "ten", "sur"], 3)) for _ in range(n))
    texts = [text(200) for _ in range(40)]
    rows = [(i, t, "en", f"s{i % 3}", 0) for i, t in enumerate([*texts, texts[0], texts[1] + " ka", None, "short"])]
    folder = f"{scratch}/corpus"
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        kept.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        sizes.append(docs.count())
    assert sizes[:3] == [42, 41, 40] and 30 <= sizes[3] < 40
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == sizes[3]


def test_own_columns_and_unique_texts_come_through(spark, scratch):
    draw = np.random.default_rng(6)
    text = lambda n: " ".join("".join(draw.choice(["ka", "lo", "mi", "ten", "sur"], 3)) for _ in range(n))
    texts = [text(200) for _ in range(12)]
    # Id 5 stands for a near copy of text 0 and for a text of its own.
    rows = [(i, t, "en", "s", f"shop-{i}", -i, i) for i, t in enumerate(texts)] + [(5, texts[0] + " ka", "en", "s", "copy", 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, domain string, n_words long, epoch int").repartition(3)
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "domain", "n_words", "epoch"], name
    assert sorted(map(tuple, docs.collect())) == sorted(rows[:-1])
    mixed = set(map(tuple, corpus_pipeline.mix_sources(spark, docs, scratch).collect()))
    assert mixed < set(rows[:-1]) and len(mixed) >= 8


def test_a_failed_run_goes_on_from_its_last_stage(spark, scratch, monkeypatch):
    folder, calls = f"{scratch}/failed-run", []

    def stage(name, fails=False):
        def apply(spark, docs, sf_dir):
            calls.append(name)
            if fails and calls.count(name) == 1:
                raise OSError("lost the cluster")
            return docs.withColumn("text", F.concat("text", F.lit(name)))
        return name, apply

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b", fails=True), stage("c")])
    spark.createDataFrame([(1, "x")], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    with pytest.raises(OSError):
        corpus_pipeline.run(spark, folder, f"{folder}/stages")
    assert corpus_pipeline.run(spark, folder, f"{folder}/stages").first()["text"] == "xabc" and calls == ["a", "b", "b", "c"]
