"""Every streaming job ends with the batch job's answer, on data with nulls and repeats."""

from __future__ import annotations

from pyspark.sql import functions as F

from plumage.operators import schema
from plumage.plans import checklists, conversion, models
from plumage.plans.dataset import ChecklistDataset
from plumage.streaming import jobs
from tests.helpers import assert_same_rows


def _rows(df, cols=None):
    return [tuple(r) for r in (df.select(*cols) if cols else df).collect()]


def test_stream_shares_equal_batch(spark, odd_dir):
    assert_same_rows(_rows(jobs.streaming_species_state_shares(spark, odd_dir)),
                     _rows(checklists.species_state_shares(spark, odd_dir)), "shares")


def test_stream_validation_equals_batch(spark, odd_dir):
    batch = checklists.validation_line_counts(spark, odd_dir).where(F.col("file_name").isNotNull())
    assert_same_rows(_rows(jobs.streaming_validation_counts(spark, odd_dir)), _rows(batch), "validation")


def test_stream_kinds_equal_batch(spark, odd_dir):
    assert_same_rows(_rows(jobs.streaming_column_kinds(spark, odd_dir)),
                     _rows(conversion.column_kinds_job(spark, odd_dir), ["pos", "name", "kind"]), "kinds")


def test_stream_votes_equal_batch(spark, odd_dir):
    assert_same_rows(_rows(jobs.streaming_vote_averages(spark, odd_dir)),
                     _rows(models.average_saved_votes(spark, odd_dir)), "votes")


def test_stream_domains_equal_batch(spark, odd_dir):
    ds = ChecklistDataset(spark, odd_dir)
    cols = ds.observation_columns()
    kinds = schema.collect_kinds(schema.infer_kinds(ds.rows, columns=cols))
    values = schema.nominal_values(ds.rows.withColumnRenamed("loaded_at", "_t"), kinds, cols)
    # Brute force for the first load time: every (column, value) pair of every row.
    cells = ", ".join(f"struct('{c}' AS name, {schema.sql_present_value(schema.quote_ident(c))} AS value)"
                      for c in cols)
    firsts = (ds.rows.select("loaded_at", F.expr(f"inline(array({cells}))"))
              .groupBy("name", "value").agg(F.min("loaded_at").alias("first_loaded")))
    batch = values.join(firsts, ["name", "value"]).select("name", "value", "first_loaded")
    assert_same_rows(_rows(jobs.streaming_nominal_domains(spark, odd_dir)), _rows(batch), "domains")
