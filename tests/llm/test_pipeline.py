"""The stages one after another over a small table with odd rows."""

import corpus_pipeline
from sootline.sources.tables import read_table


def test_each_stage_takes_what_the_last_one_kept(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.settled(stage(spark, docs, odd_dir), name)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = kept
    assert corpus_pipeline.pack_sequences(spark, docs, odd_dir).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
