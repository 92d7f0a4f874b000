import os

import corpus_pipeline as P
from reviewlens.llm.storage import read_table


def test_stages_keep_the_columns_and_remove_rows(spark, data_root):
    folder = f"{data_root}/odd"
    docs = read_table(spark, folder, "documents")
    for name, stage in P.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == docs.columns
        assert 0 < kept.count() < docs.count(), name
        assert kept.exceptAll(docs).isEmpty()
        docs = kept
    packed = P.STAGES[-1][1](spark, docs, folder)
    assert packed.where("piece = 0").count() == docs.count()
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").isEmpty()


def test_empty_table(spark, data_root):
    folder = os.path.join(data_root, "odd")
    empty = read_table(spark, folder, "documents").limit(0)
    for _, stage in P.STAGES:
        assert stage(spark, empty, folder).collect() == []
