"""The corpus pipeline: what each stage keeps, and odd rows."""

from bizframes.sources.tables import load_table
from corpus_pipeline import STAGES, keep_good_quality, keep_one_of_near_duplicates, run


def test_stages_keep_columns_and_odd_rows(spark, tiny_dir):
    # Names that stages use themselves, and one with a space.
    docs = load_table(spark, tiny_dir, "documents").selectExpr("*", "doc_id AS row", "'kept' AS n_lines", "1 AS score", "source AS `my col`")
    odd = spark.createDataFrame([(None, "no id at all", None, None, None, None, "kept", 1, None), (10**9, None, None, "s", 0, 10**9, "kept", 1, "s"),
                                 (10**9 + 1, "", "en", None, None, 10**9 + 1, "kept", 1, None)], docs.schema)
    kept = docs.unionByName(odd)
    for _, step in STAGES[:-1]:
        before, kept = kept.count(), step(spark, kept, tiny_dir).cache()
        assert kept.columns == docs.columns and 0 < kept.count() <= before
        assert kept.where("doc_id is null").count() == 1
        assert kept.where("row <=> doc_id and n_lines = 'kept' and score = 1 and `my col` <=> source").count() == kept.count()
    assert STAGES[-1][1](spark, kept, tiny_dir).count() == kept.count()


def test_no_labels_keep_all_documents(spark, tiny_dir, tmp_path):
    load_table(spark, tiny_dir, "labels").limit(0).write.parquet(str(tmp_path / "labels.parquet"))
    docs = load_table(spark, tiny_dir, "documents")
    assert keep_good_quality(spark, docs, str(tmp_path)).count() == docs.count() > 0


def test_near_duplicates_among_repeated_ids(spark, tiny_dir):
    copied, alone, twice = "one two three four five six", "a text that no other row holds", "this row stands here two times"
    rows = [(7, copied), (3, copied), (7, alone), (5, twice), (5, twice), (None, copied)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], load_table(spark, tiny_dir, "documents").select("doc_id", "text", "lang", "source", "n_chars").schema)
    kept = [(r.doc_id, r.text) for r in keep_one_of_near_duplicates(spark, docs, tiny_dir).collect()]
    assert sorted(kept, key=str) == sorted([(3, copied), (7, alone), (5, twice), (None, copied)], key=str)


def test_run(spark, tiny_dir):
    docs, out = load_table(spark, tiny_dir, "documents"), run(spark, tiny_dir)
    assert 0.4 * docs.count() < out.count() < docs.count() and out.where("size(token_ids) != n_tokens").count() == 0
    assert out.join(docs, "doc_id", "left_anti").count() == 0
