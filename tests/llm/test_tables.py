"""Tables that a stage of the pipeline writes on its way."""

from __future__ import annotations

import os
from urllib.parse import urlparse

import corpus_pipeline
from plumage.llm.tables import written
from plumage.session import scratch_path


def test_only_results_of_stages_stay(spark, monkeypatch):
    folder, places = scratch_path(spark, "made-up-texts"), []
    spark.createDataFrame([(1, "one"), (2, "two")], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")

    def stage(spark, docs, folder):
        on_its_way = written(docs, "on-its-way")
        places.append(os.path.dirname(urlparse(on_its_way.inputFiles()[0]).path))
        assert os.path.isdir(places[-1])
        return on_its_way.where("doc_id = 2")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", stage), ("second", stage)])
    assert [tuple(r) for r in corpus_pipeline.run(spark, folder).collect()] == [(2, "two")]
    assert len(places) == 2 and not any(map(os.path.exists, places))
    assert spark.read.parquet(f"{folder}/documents.parquet").count() == 2
