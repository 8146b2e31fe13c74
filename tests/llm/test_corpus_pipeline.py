"""Stages of the corpus pipeline."""

import corpus_pipeline
from corpus_pipeline import drop_benchmark_passages

from ledgerspan.llm.decontamination import find_contamination
from ledgerspan.llm.shingle_join import near_duplicates
from ledgerspan.sources import stored


def test_very_short_benchmark_items_drop_no_documents(spark, tmp_path):
    long = "one two three four five six seven eight nine ten eleven"
    items = [(1, "Water!"), (2, "são 12"), (3, "which sea is the deepest"), (4, long), (5, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["clean water", "eles são 12 aqui", "tell me which sea is the deepest", f"so {long} and on", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_benchmark_passages(spark, docs, str(tmp_path)).collect()) == [0, 1, 4]


def test_whole_pipeline(spark, data_root):
    """Each stage keeps the columns and drops what it is for; what is left is encoded in full."""
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {"documents": {r.doc_id for r in docs.select("doc_id").collect()}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        if name == "near-duplicate join":
            assert near_duplicates(docs).where("component_id <> doc_id").isEmpty()
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    sets = list(kept.values())
    assert all(later <= earlier for earlier, later in zip(sets, sets[1:], strict=False))
    assert kept["secret scan"] == kept["benchmark decontamination"]
    assert find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).where("n_hit > 0").isEmpty()
    ended = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in ended} == kept["secret scan"] and len(ended) == docs.count()
    assert all(r.same_as_sentencepiece and r.n_pieces == len(r.ids) for r in ended)
