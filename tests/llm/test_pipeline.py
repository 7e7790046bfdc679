"""The pipeline's stages keep every column of the documents, whatever its name, and empty tables stay empty."""

from __future__ import annotations

import collections

import corpus_pipeline

#: Names that the stages or their operators use themselves, and one with a dot.
CLASHES = ["quality", "row", "_row", "doc", "line_counts", "component_id", "segment", "contaminated", "a.b"]


def test_stages_keep_clashing_columns(spark, scratch):
    texts = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(12)]
    columns = ", ".join(f"`{c}` string" for c in CLASHES)
    schema = f"doc_id long, text string, {columns}, n_chars long"
    rows = [(i, t, *(f"{c} {i}" for c in CLASHES), len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, "nothing of this occurs")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, spark.createDataFrame(rows, schema), scratch)
        assert kept.columns == spark.createDataFrame([], schema).columns
        assert collections.Counter(map(tuple, kept.collect())) == collections.Counter(rows)
        assert stage(spark, spark.createDataFrame([], schema), scratch).count() == 0
