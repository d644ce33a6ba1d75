"""All stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from topiclake.llm import queries


def written(spark, folder, labels):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(3, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n)) + "."
    texts = [prose(80) for _ in range(60)]
    passage = prose(30)
    texts += [texts[3], texts[3] + " end", f"{prose(60)} {passage}", f"{prose(60)} {passage}", f"{prose(50)} write to eva@mail.example.com now"]
    rows = [(i, text, "en", "made up", len(text or "")) for i, text in enumerate([*texts, None, ""])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(f"{folder}/labels.parquet")
    return texts


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, scratch):
    texts = written(spark, scratch, [])
    docs, after = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        after.append({r.doc_id: r for r in docs.collect()})
    graded, single, cut, private, packed = after
    assert len(graded) == len(texts) + 2  # without labels nothing speaks against a document
    assert set(graded) - set(single) == {60, 61}
    assert cut[62].text == texts[62] and len(cut[63].text) < len(texts[63]) - 100
    assert "eva@mail" not in private[64].text and private[5].text == texts[5]
    assert set(packed) == set(private)
    assert corpus_pipeline.run(spark, scratch).count() == docs.count()


def test_the_surrogate_key_is_secret_and_stays(spark, monkeypatch):
    monkeypatch.delenv("SURROGATE_KEY", raising=False)
    key = queries.surrogate_key(spark)
    assert len(key) == 64 and queries.surrogate_key(spark) == key
    monkeypatch.setenv("SURROGATE_KEY", "of the operator")
    assert queries.surrogate_key(spark) == "of the operator"
