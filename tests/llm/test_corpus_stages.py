"""What each stage of the corpus pipeline keeps and changes, on rows made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, gone string, key int"  # the last two are named like columns made on the way


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, text, "x", 1) for i, text in rows], SCHEMA).repartition(3)


def kept(df):
    assert df.columns == ["doc_id", "text", "gone", "key"]
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_one_of_each_class_stays_and_no_other_text_is_lost(spark, scratch):
    first, second, third = map(prose, range(3))
    rows = [(1, first), (2, first + " end"), (2, second), (3, third), (3, third), (None, third), (4, None), (5, ""), (6, "")]
    expected = [(1, first), (2, second), (3, third), (None, third), (4, None), (5, ""), (6, "")]
    assert kept(corpus_pipeline.keep_one_of_each(spark, table(spark, rows), scratch)) == sorted(expected, key=str)


def test_documents_with_benchmark_passages_go(spark, scratch):
    item = prose(7, 20)
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, f"{prose(8)} {item.upper()} {prose(9)}"), (2, prose(8)), (3, " ".join(item.split()[:12])), (4, None), (5, "")]
    assert kept(corpus_pipeline.keep_uncontaminated(spark, table(spark, rows), scratch)) == sorted(rows[1:], key=str)


def test_secrets_are_replaced_and_every_document_stays(spark, scratch):
    # An invented password.
    rows = [(1, "before password = hunter2hunter2 after"), (2, prose(1)), (2, prose(1)), (3, None), (4, "")]
    got = kept(corpus_pipeline.hide_secrets(spark, table(spark, rows), scratch))
    assert [r for r in got if r[0] != 1] == sorted(rows[1:], key=str)
    changed = dict(got)[1]
    assert "hunter2" not in changed and changed.startswith("before ") and changed.endswith(" after")


def test_an_empty_corpus_passes_every_stage(spark, scratch):
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
