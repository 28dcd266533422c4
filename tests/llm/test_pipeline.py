import os

from sparkworks.llm.packing import default_vocabulary


def test_stages_in_turn(spark, odd_dir):
    from corpus_pipeline import STAGES, run

    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, odd_dir)
        assert docs.columns == columns, name
    assert 0 < docs.count() < before
    packed = run(spark, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert os.path.exists(default_vocabulary())
