"""The whole pipeline over a few made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from filingscan.llm.quality import COMMON_WORDS


def made_text(chance, n):
    common = COMMON_WORDS["en"].split()
    return " ".join(chance.choice(common) if chance.random() < 0.5 else "".join(chance.choice("aeinrst") for _ in range(6)) for _ in range(n))


def written(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(str(folder / "documents.parquet"))
    return spark.read.parquet(str(folder / "documents.parquet"))


def test_stages_take_effect(spark, tmp_path):
    chance = random.Random(4)
    texts = [made_text(chance, 300) for _ in range(40)]
    shared, brief = made_text(chance, 120), made_text(chance, 60)
    texts[3], texts[4] = f"{shared} {texts[3]}", f"{texts[4]} {shared}"
    texts[5], texts[6] = f"{texts[5]} {brief}", f"{brief} {texts[6]}"
    texts[8] += made_text(chance, 60_000)
    # Columns named like those that stages work with must not disturb them.
    rows = [(i, t, "en", f"s{i % 2}", len(t), 1, "x", 1, "x") for i, t in enumerate(texts)]
    rows += [(100, texts[7], "en", "s1", *[None] * 5), (101, "#$% | <> " * 300, "en", "s1", *[None] * 5), (102, *[None] * 8), (0, *rows[0][1:])]
    docs = written(
        spark, tmp_path, rows,
        "doc_id long, text string, lang string, source string, n_chars long, kept_id long, bits string, row_key long, place string",
    )
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns, name
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == set(range(40))
    assert shared[20:-20] not in kept[3] + kept[4]
    assert brief[20:-20] not in kept[5] + kept[6]
    assert all(kept[i] == texts[i] for i in range(9, 40))  # clean documents are left alone
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == set(range(40))


def test_small_sources_weigh_more_than_their_size(spark, tmp_path):
    rows = [(i, f"{i:04d} " * 40, "small" if i % 10 == 0 else "big") for i in range(1000)]
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), str(tmp_path))
    found = [(r.doc_id, r.source) for r in mixed.collect()]
    assert {i for i, _ in found} == set(range(1000))
    # Shares of 0.1 and 0.9 to the power of 0.7 make 0.177 of the whole.
    for part in (found, found[: len(found) // 2], found[len(found) // 2 :]):
        assert abs(sum(source == "small" for _, source in part) / len(part) - 0.177) < 0.02


def test_empty_table(spark, tmp_path):
    written(spark, tmp_path, [], "doc_id long, text string, lang string, source string, n_chars long")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
