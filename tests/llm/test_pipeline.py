"""The stages from documents to token ids."""

from __future__ import annotations

import pyarrow as pa

import corpus_pipeline


def batch_sizes(spark, docs, sf_dir):
    """A stage that returns the bytes of each batch its workers get."""
    return docs.mapInArrow(lambda batches: (pa.record_batch([pa.array([b.nbytes])], ["size"]) for b in batches), "size long")


def test_workers_get_texts_in_small_batches(spark):
    docs = spark.range(200, numPartitions=1).selectExpr("repeat('word ', 20000) AS text")
    sizes = [r.size for r in corpus_pipeline.in_small_batches(batch_sizes)(spark, docs, "").collect()]
    assert sum(sizes) >= 200 * 100_000
    assert max(sizes) <= corpus_pipeline.BATCH_BYTES + 200_000


def test_all_stages_work_in_small_batches():
    assert all(hasattr(stage, "__wrapped__") for _, stage in corpus_pipeline.STAGES)
