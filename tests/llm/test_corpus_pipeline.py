"""The whole pipeline over a small corpus made up here, with odd rows."""

import random

import corpus_pipeline


def prose(seed: int, sentences: int = 14) -> str:
    r = random.Random(seed)
    words = ["".join(r.choices("abdegilmnoprstu", k=r.randint(2, 8))) for _ in range(400)]
    return " ".join(" ".join(r.choices(words, k=r.randint(6, 12))).capitalize() + "." for _ in range(sentences))


def test_stages_keep_every_document_of_its_own(spark, tmp_path):
    item = prose(90, 3)
    passage = prose(91, 12)
    texts = [
        (1, prose(1)), (2, prose(1)), (2, prose(2)),  # two documents numbered 2, one of them a copy of 1
        (3, prose(3)), (3, prose(3)),  # a row given twice
        (4, None), (5, ""), (6, "Home | News | Contact | About"), (7, prose(7) + " " + item + " " + prose(8)),
        (8, prose(9, 30) + " " + passage), (9, prose(10, 30) + " " + passage), (None, prose(11)), (None, prose(11)),
    ]
    rows = [(doc_id, text, f"w{k}", "h", k, 0) for k, (doc_id, text) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, text_hash string, kept int, n_chars int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == ["doc_id", "text", "words", "text_hash", "kept", "n_chars"]
        kept[name] = docs.collect()
        assert all(r.n_chars == len(r.text) and r.words == f"w{r.kept}" for r in kept[name])
    assert sorted(r.kept for r in kept["quality_rules"]) == [0, 1, 2, 3, 4, 8, 9, 10, 11, 12]
    near = kept["near_duplicates"]
    assert sorted((r.doc_id or 0, r.text) for r in near) == sorted((k or 0, texts[n][1]) for n, k in ((0, 1), (2, 2), (3, 3), (8, 7), (9, 8), (10, 9), (11, None), (12, None)))
    assert {r.doc_id: passage in r.text for r in kept["repeated_passages"] if r.doc_id in (8, 9)} == {8: True, 9: False}
    assert sorted(r.doc_id or 0 for r in kept["benchmark_leaks"]) == [0, 0, 1, 2, 3, 8, 9]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id or 0 for r in packed) == [0, 0, 1, 2, 3, 8, 9]
