"""Forest votes on a learnable label, and streaming jobs resuming from their checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from plumage.session import scratch_path
from plumage.sources.arff import parse_header


def test_streaming_shares_resume_equals_batch(spark, small_dir):
    from plumage.plans.checklists import species_state_shares
    from plumage.streaming.jobs import species_state_shares_stream
    rows = spark.read.parquet(f"{small_dir}/checklist_rows.parquet")
    side = spark.read.parquet(f"{small_dir}/side_files.parquet")
    base = scratch_path(spark, "stream-test")
    landing = f"{base}/input/checklist_rows.parquet"
    os.makedirs(landing.replace("file:", ""), exist_ok=True)
    side.write.parquet(f"{base}/input/side_files.parquet")
    parts = rows.randomSplit([0.5, 0.5], seed=3)
    parts[0].write.mode("append").parquet(landing)
    species_state_shares_stream(spark, f"{base}/input", f"{base}/out", f"{base}/ckpt", 1).count()
    parts[1].write.mode("append").parquet(landing)
    # The species are listed in another order by now; the kept sums must stay with their names.
    reordered = F.array_join(F.reverse(F.split("line", ",")), ",")
    side.withColumn("line", F.when(F.col("file_name").startswith("species/"), reordered).otherwise(
        F.col("line"))).write.mode("overwrite").parquet(f"{base}/input/side_files.parquet")
    resumed = species_state_shares_stream(spark, f"{base}/input", f"{base}/out", f"{base}/ckpt", 1)
    batch = species_state_shares(spark, small_dir)
    key = lambda r: (r.measure, r.grp or "")
    assert sorted(map(tuple, resumed.collect()), key=lambda t: (t[0], t[1] or "")) == \
        sorted(map(tuple, batch.collect()), key=lambda t: (t[0], t[1] or ""))


def test_streaming_arff_append_over_two_batches(spark, small_dir):
    from plumage.plans.dataset import ChecklistDataset
    from plumage.streaming.jobs import arff_append_stream
    ds = ChecklistDataset(spark, small_dir)
    base = scratch_path(spark, "arff-stream-test")
    landing = f"{base}/input/checklist_text.parquet"
    spark.read.parquet(f"{small_dir}/side_files.parquet").write.parquet(f"{base}/input/side_files.parquet")
    for part in ds.text.randomSplit([0.5, 0.5], seed=5):
        part.write.mode("append").parquet(landing)
    out = arff_append_stream(spark, f"{base}/input", f"{base}/out", f"{base}/ckpt", 1)
    data = out.where("section = 'data'")
    assert data.count() == ds.valid_raw_lines().count()
    assert data.select("epoch").distinct().count() >= 2
    assert out.where("section = 'header' AND line = '@data'").count() >= 1
