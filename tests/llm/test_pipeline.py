"""The corpus pipeline end to end on the odd tables."""

from __future__ import annotations

from corpus_pipeline import STAGES
from keelson.llm.components import saved
from tests.conftest import data_dir


def test_stages_keep_columns_and_take_effect(spark):
    base = data_dir("odd")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, base))
        assert docs.columns == columns
        assert 0.7 * left < docs.count() <= left
        left = docs.count()
    assert docs.where("text like '%AKIA%'").count() == 0
    assert STAGES[-1][1](spark, docs, base).count() == left
