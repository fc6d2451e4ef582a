import pytest

import corpus_pipeline

# Invented documents.
LONG = "A long report on the weather of the coast says that the wind will turn to the north and that rain is likely in the evening hours"
OTHER = "The committee met on Monday to plan the summer fair and asked all members to bring chairs, tables and a cake for the guests"


def test_near_copies_are_told_apart_by_their_text(spark):
    rows = [(1, LONG, "a"), (2, LONG + " again", "b"), (2, OTHER, "c"), (3, LONG, "d"), (None, LONG, "e"), (None, "Nobody else wrote this line about the old bridge", "f"),
            (4, None, "g"), (5, "", "h"), (6, OTHER + " soon", "i"), (7, "same row here with a few more words", "j"), (7, "same row here with a few more words", "j")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.row for r in kept.collect()) in (["a", "f", "g", "h", "i", "j"], ["a", "c", "f", "g", "h", "j"])
    usual = docs.where("row IN ('a', 'd', 'g', 'i')")
    assert sorted(r.row for r in corpus_pipeline.drop_near_copies(spark, usual, "").collect()) == ["a", "g", "i"]
    assert corpus_pipeline.drop_near_copies(spark, docs.limit(0), "").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_all_stages(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    given = spark.read.parquet(f"{path}/documents.parquet")
    docs = given
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, path)
        assert left.columns == given.columns, name
        assert 0 < left.count() <= docs.count(), name
        docs = left
    tokens = corpus_pipeline.run(spark, path)
    assert {r.doc_id for r in tokens.collect()} == {r.doc_id for r in docs.collect()}
    assert docs.count() > given.count() / 2
