"""The corpus pipeline on the small tables."""

import corpus_pipeline
from shopflow.sources.tables import read_table
from tests.oracle import data_dir


def test_stages_keep_columns_and_drop_copies(spark):
    folder = data_dir("sf0.001")
    docs = read_table(spark, folder, "documents").limit(60)
    added = docs.unionByName(docs.where("doc_id < 5")).withColumn("row", docs.doc_id)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        added = stage(spark, added, folder)
        assert added.columns == [*docs.columns, "row"]
    rows = added.collect()
    assert 40 < len(rows) == len({r.doc_id for r in rows})
    assert corpus_pipeline.as_pieces(spark, added, folder).where("restored").count() == len(rows)
