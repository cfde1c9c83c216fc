"""The whole pipeline on a few invented documents, and on tables with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(21)
    word = lambda: "".join(rng.choice("etaoinshr") for _ in range(max(1, round(rng.gauss(5, 2)))))
    prose = lambda n: " ".join(word() for _ in range(n)).capitalize() + "."
    item = prose(40)
    texts = {i: prose(rng.randrange(60, 300)) for i in range(400)}
    texts[400] = " ### ".join(texts[0].split())  # junk
    texts[401] = texts[1] + " " + word()  # near copy
    texts[402] = prose(50) + " " + item + " " + prose(50)  # contains a test item
    texts[403] = prose(60) + " someone@example.com " + prose(60)  # an address made up for the test
    texts[404] = "too short"
    texts[405] = None
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()] + [(None, prose(80), None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert set(kept[0]) == {*range(404), None} - {400}
    assert set(kept[1]) == set(kept[0]) - {401}
    assert set(kept[2]) == set(kept[1]) - {402}
    assert {i for i in kept[2] if kept[3][i] != kept[2][i]} == {403} and " <EMAIL> " in kept[3][403]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted({r.doc_id for r in packed} - {None}) == sorted(set(kept[3]) - {None})


def test_odd_tables(spark, odd_tables):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet")
    packed = corpus_pipeline.run(spark, odd_tables)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()


def test_empty_tables(spark, sf_small, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
