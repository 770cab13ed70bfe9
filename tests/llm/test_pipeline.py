"""Each stage of the corpus pipeline on odd rows. All texts are made up for the tests."""

import corpus_pipeline as pipeline

TEXT = "The quick brown fox jumps over the lazy dog while seven grey cats watch from the old stone wall near our house. "
ITEM = "Seven wise sailors crossed the silent northern harbour before the early morning bells were ringing."
DOCS = [
    (1, TEXT * 3, "en"), (2, None, "en"), (3, "😀😀 123", "en"), (4, TEXT * 3, "en"), (5, "Hi there.", None),
    (6, TEXT + "Write to a.b@mail.example.com now.", "en"), (7, TEXT + ITEM, "en"), (7, TEXT + ITEM, "en"), (8, "zzzzzzzz " * 2000, None),
]


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    # Extra columns carry names that the operators use themselves.
    schema = "doc_id long, text string, lang string, source string, n_chars long, score double, spans string, kept int"
    rows = [(i, t, lang, "web", len(t or ""), 0.5, "x", 1) for i, t, lang in DOCS]
    docs = spark.createDataFrame(rows, schema)
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    ids = []
    for _, stage in pipeline.STAGES[:-1]:
        columns = docs.schema.simpleString()
        docs = stage(spark, docs, str(tmp_path))
        assert docs.schema.simpleString() == columns
        ids.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    assert ids == [[1, 4, 5, 6, 7, 7], [1, 5, 6, 7, 7], [1, 5, 6], [1, 5, 6]]
    masked = docs.where("doc_id = 6").first()
    assert masked.text.endswith("Write to <email> now.") and masked.n_chars == len(masked.text) and masked.score == 0.5
    packed = pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {1, 5, 6}
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
