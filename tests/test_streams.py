"""Streaming jobs: results after a stop and a restart equal the batch results."""

import os
import tempfile
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_result
from velocast.plans import quality, tables
from velocast.sources.schemas import DEMAND_TRAIN
from velocast.streaming import readings as st

PIECES = 6


@pytest.fixture(scope="module")
def pieces(odd):
    """The odd labelled table cut, in stored order, into files streamed one per micro-batch."""
    folder = tempfile.mkdtemp(prefix="velocast-stream-")
    table = pq.read_table(os.path.join(odd, "demand_train.parquet"))
    step = -(-table.num_rows // PIECES)
    for i in range(PIECES):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:02d}.parquet"))
    return folder


def staged(pieces, upto):
    """A delivery folder holding the first ``upto`` pieces (links, so nothing is copied)."""
    folder = tempfile.mkdtemp(prefix="velocast-arrivals-")
    for name in sorted(os.listdir(pieces))[:upto]:
        os.symlink(os.path.join(pieces, name), os.path.join(folder, name))
    return folder


def add_rest(pieces, folder):
    for name in sorted(os.listdir(pieces)):
        target = os.path.join(folder, name)
        if not os.path.exists(target):
            os.symlink(os.path.join(pieces, name), target)


def two_runs(spark, pieces, job):
    """Run ``job`` on the first pieces, stop, deliver the rest and run it again on the same checkpoint."""
    arrivals = staged(pieces, 2)
    out = tempfile.mkdtemp(prefix="velocast-out-")
    job(spark, st.stream_source(spark, arrivals, DEMAND_TRAIN, files_per_batch=1), out)
    add_rest(pieces, arrivals)
    return job(spark, st.stream_source(spark, arrivals, DEMAND_TRAIN, files_per_batch=1), out)


def test_dedupe_survives_restart(spark, pieces, odd):
    out = two_runs(spark, pieces, st.dedupe_stream)
    expected = duckdb_result(odd, "SELECT * FROM demand_train QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY loaded_at) = 1")
    assert_same_rows(out, expected)


def test_upsert_survives_restart(spark, pieces, odd):
    store = two_runs(spark, pieces, st.upsert_current_stream)
    assert_same_rows(store.read().select(*tables.CURRENT_COLUMNS), duckdb_result(odd, tables.MERGE_LATE_REVISIONS_SQL))


def test_validation_survives_restart(spark, pieces, odd):
    store = two_runs(spark, pieces, st.validation_stream)
    status = st.status_columns(st.classify_training(store.read()))
    assert_same_rows(status, duckdb_result(odd, quality.VALIDATE_TRAINING_READINGS_SQL))


def test_streamed_readings_are_shuffled_once(spark, pieces, odd, capsys):
    store = two_runs(spark, pieces, st.validation_stream)
    status = st.status_columns(st.classified_from_stream(store))
    status.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert_same_rows(status, duckdb_result(odd, quality.VALIDATE_TRAINING_READINGS_SQL))


def test_hourly_totals_survive_restart(spark, pieces, odd):
    out = two_runs(spark, pieces, st.hourly_totals_stream)
    assert_same_rows(out, duckdb_result(odd, st.STREAM_HOURLY_SYSTEM_TOTALS_SQL))


def test_live_state_holds_open_hours_only(spark, pieces, odd):
    folders = []

    def job(session, source, folder):
        folders.append(folder)
        return st.hourly_totals_stream(session, source, folder)

    out = two_runs(spark, pieces, job)
    assert dict(out.dtypes)["hour"] == "timestamp_ntz"
    live, closed, late = (store.rows() for store in st.hourly_stores(spark, folders[-1]))
    newest = max(pq.read_table(os.path.join(pieces, name), columns=["loaded_at"])["loaded_at"].to_pandas().max() for name in sorted(os.listdir(pieces))[2:])
    assert live.where(F.col("hour") < F.lit(newest - timedelta(hours=48)).cast("timestamp_ntz")).isEmpty()
    assert not closed.isEmpty() and not late.isEmpty()


def test_replayed_epoch_changes_nothing(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="velocast-out-")
    source = st.stream_source(spark, st.table_stream_path(sf0001, "demand_train"), DEMAND_TRAIN)
    store = st.upsert_current_stream(spark, source, folder)
    before = store.read().select(*tables.CURRENT_COLUMNS).toPandas()
    # the last epoch's rows merged again under the same batch id, as after a failure before its commit was logged
    last = sorted(store.committed())[-1]
    rows = spark.read.parquet(os.path.join(sf0001, "demand_train.parquet"))
    store.write_batches(tables.batch_versions(rows.withColumn("_batch", F.lit(last)), ["_batch"]), [last])
    assert_same_rows(store.read().select(*tables.CURRENT_COLUMNS), before)


def test_compaction_keeps_results(spark, pieces, odd, monkeypatch):
    # compact after every second micro-batch so the six pieces cross several snapshots
    monkeypatch.setattr(st, "COMPACT_EVERY", 2)
    store = two_runs(spark, pieces, st.upsert_current_stream)
    assert any(b.startswith("snapshot-") for _, b, _ in store._markers())
    assert_same_rows(store.read().select(*tables.CURRENT_COLUMNS), duckdb_result(odd, tables.MERGE_LATE_REVISIONS_SQL))
    out = two_runs(spark, pieces, st.hourly_totals_stream)
    assert_same_rows(out, duckdb_result(odd, st.STREAM_HOURLY_SYSTEM_TOTALS_SQL))
    vstore = two_runs(spark, pieces, st.validation_stream)
    status = st.status_columns(st.classify_training(vstore.read()))
    assert_same_rows(status, duckdb_result(odd, quality.VALIDATE_TRAINING_READINGS_SQL))
