"""The corpus pipeline stage by stage."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

import corpus_pipeline
from sanitas.llm.storage import BATCH_BYTES, short_batches


def test_stages_pass_documents_on(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, size = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, small_dir))
        left = docs.count()
        assert docs.columns == columns and 0.7 * size <= left <= size, name
        size = left
    mixed = corpus_pipeline.mix(spark, docs, small_dir)
    assert 0 < mixed.count() <= size and mixed.where("taken <= 0").count() == 0


def test_stages_judge_rows_and_not_ids(spark, tmp_path):
    """Made-up documents: one that each stage has to drop, under ids that are null or repeated."""
    draw = np.random.default_rng(8)
    text = lambda size: " ".join(f"w{x}" for x in draw.integers(0, 5000, size))
    copied, item = text(120), text(30)
    vile = lambda: f"{text(20)} vile rotten vile rotten {text(20)}"
    labelled = [(i, vile() if i % 2 else text(40), "en", "a") for i in range(100, 500)]
    odd = [(1, copied, "en", "a"), (5, copied + " end", "en", "a"), (5, text(80), "en", "b"), (None, vile(), "en", "b"),
           (None, text(70), None, None), (7, f"{text(40)} {item} {text(40)}", "en", "a"), (7, text(60), "en", "a"), (8, None, None, None)]
    schema = "doc_id long, text string, lang string, source string"
    spark.createDataFrame([(i, i % 2) for i in range(100, 500)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(odd + labelled, schema)
    count = lambda frame: sorted((x.doc_id or 0, x.text or "") for x in frame.collect() if (x.doc_id or 0) < 100)
    rows = lambda *left_out: sorted((x[0] or 0, x[1] or "") for i, x in enumerate(odd) if i not in left_out)
    assert count(corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))) == rows(3)
    assert count(corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))) in (rows(0), rows(1))
    assert count(corpus_pipeline.drop_benchmarks(spark, docs, str(tmp_path))) == rows(5)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_long_texts_reach_python_in_short_batches(spark, tmp_path):
    docs = spark.range(3000).selectExpr("id", "repeat(chr(97 + id % 26), 10000) AS text").coalesce(1)
    docs.write.parquet(f"{tmp_path}/long")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes], "rows": [batch.num_rows]})

    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    with short_batches(spark):
        found = spark.read.parquet(f"{tmp_path}/long").mapInArrow(sizes, "size long, rows long").collect()
    assert sum(x.rows for x in found) == 3000 and max(x.size for x in found) < 2 * BATCH_BYTES
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
