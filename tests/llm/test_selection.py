"""Documents are selected whole, whatever their other columns are called."""

from __future__ import annotations

from pyspark.sql import functions as F

from touchline.llm import tables


def test_other_columns_come_back_unchanged(spark):
    rows = [(i % 7, f"text {i % 5}", i % 7 * 10, f"m{i % 7}", None) for i in range(35)] + [(1, "text 1", 10, "m1", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key long, _marked string, row string").repartition(3)
    some = docs.filter("doc_id < 3").select(tables.fingerprint().alias("text_key"))
    assert sorted(map(str, map(tuple, tables.without(docs, some).collect()))) == sorted(str(r) for r in rows if r[0] >= 3)
    found = tables.only(docs, some.filter(F.lit(True)))
    assert found.columns == docs.columns
    assert sorted(map(str, map(tuple, found.collect()))) == sorted({str(r) for r in rows if r[0] < 3})
