import corpus_pipeline


def test_stages_narrow_mix_and_encode(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = corpus_pipeline.read_documents(spark, folder)
    kept = corpus_pipeline.drop_near_copies(spark, corpus_pipeline.drop_exact_copies(spark, docs, folder), folder)
    assert kept.columns == docs.columns and kept.select("text").distinct().count() == kept.count() < docs.count()
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.where("not exact").count() == 0 and 0 < pieces.select("doc_id").distinct().count() <= docs.count()
    empty = docs.where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0


def test_stages_carry_odd_rows_and_any_columns(spark, data_dir, odd_rows):
    folder = f"{data_dir}/sf0.001"
    rows = [(*row, None, "a", "x", 1, 2, 3, 4) for row in odd_rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _content string, times int, _copy int, copy int, taken_id int")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert {tuple(r)[4:] for r in kept.collect()} <= {("x", 1, 2, 3, 4)}, name
    assert corpus_pipeline.encode(spark, docs, folder).where("not exact").count() == 0
