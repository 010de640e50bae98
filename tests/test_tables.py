"""Keyed tables: resumable day-by-day merges and forecast upserts."""

import tempfile

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_result
from velocast.operators.keyed_store import KeyedStore
from velocast.operators.validation import classify_training
from velocast.plans import quality, tables
from velocast.sources import tables as src


def test_merge_resumes_after_stop(spark, sf0001):
    store = tables.current_store(spark, tempfile.mkdtemp(prefix="velocast-merge-"))
    train = src.demand_train(spark, sf0001)
    first = tables.merge_by_load_date(train, store, stop_after=7)
    assert first == 7
    assert len(store.committed()) == 7
    rest = tables.merge_by_load_date(train, store)
    assert tables.merge_by_load_date(train, store) == 1
    dates = train.select(F.to_date("loaded_at")).distinct().count()
    assert first + rest == dates + 1  # the newest committed date is merged again each time
    assert_same_rows(store.read().select(*tables.CURRENT_COLUMNS), duckdb_result(sf0001, tables.MERGE_LATE_REVISIONS_SQL))


def test_merging_a_batch_twice_changes_nothing(spark, sf0001):
    store = tables.current_store(spark, tempfile.mkdtemp(prefix="velocast-merge-"))
    train = src.demand_train(spark, sf0001)
    tables.merge_by_load_date(train, store)
    before = store.read().select(*tables.CURRENT_COLUMNS).toPandas()
    day = sorted(store.committed())[3]
    again = train.where(F.date_format("loaded_at", "yyyy-MM-dd") == day)
    store.write_batches(tables.batch_versions(again.withColumn("_batch", F.lit(day)), ["_batch"]), [day])
    assert_same_rows(store.read().select(*tables.CURRENT_COLUMNS), before)


def test_uncommitted_upsert_is_invisible(spark):
    store = KeyedStore(spark, tempfile.mkdtemp(prefix="velocast-store-"), tables.reduce_latest_merge)
    first = spark.createDataFrame([(1, "linear", "2024-01-01 00:00:00", 1.0)], "reading_id long, model string, datetime string, count double")
    store.upsert("a", first)
    # a later merge whose rows are written but never committed, as after a stop
    second = spark.createDataFrame([(1, "linear", "2024-01-01 00:00:00", 9.0)], "reading_id long, model string, datetime string, count double")
    second.withColumn("_batch", F.lit("b")).write.partitionBy("_batch").parquet(store.root + "/batches/unfinished")
    assert [r["count"] for r in store.read().collect()] == [1.0]
    store.upsert("b", second)
    assert [r["count"] for r in store.read().collect()] == [9.0]


def test_upsert_predictions_keeps_one_row_per_reading_and_model(spark, sf0001):
    out = tables.upsert_predictions(spark, sf0001)
    per_model = {r["model"]: r["n"] for r in out.groupBy("model").agg(F.count("*").alias("n")).collect()}
    distinct_ids = src.demand_test(spark, sf0001).select("reading_id").distinct().count()
    assert per_model == {"linear": distinct_ids, "poisson": distinct_ids}
    assert out.select("reading_id", "model").distinct().count() == out.count()


def test_resumed_grid_equals_uninterrupted_grid(spark, sf0001):
    from velocast.plans import penalized, resumable

    folder = tempfile.mkdtemp(prefix="velocast-grid-")
    assert resumable.run_grid_units(spark, sf0001, folder, v=5, levels=3, units_per_pass=7, stop_after=11) is None
    assert len(resumable.unit_store(spark, folder).committed()) == 11
    resumed = resumable.run_grid_units(spark, sf0001, folder, v=5, levels=3, units_per_pass=7)
    assert len(resumable.unit_store(spark, folder).committed()) == 5 * 9
    assert_same_rows(resumed, penalized.cv_elastic_net_grid(spark, sf0001, v=5, levels=3).toPandas())


def test_snapshot_across_marker_blocks(spark, monkeypatch):
    from velocast.operators import keyed_store

    # two commits per marker folder, so a handful of upserts spans several folders
    monkeypatch.setattr(keyed_store, "_BLOCK", 2)
    store = KeyedStore(spark, tempfile.mkdtemp(prefix="velocast-store-"), tables.reduce_latest_merge)
    schema = "reading_id long, model string, datetime string, count double"
    for i in range(5):
        store.upsert(f"run{i}", spark.createDataFrame([(i % 3, "linear", "2024-01-01 00:00:00", float(i))], schema))
    store.compact(tables.reduce_latest_merge)
    store.upsert("run5", spark.createDataFrame([(0, "linear", "2024-01-01 00:00:00", 50.0)], schema))
    live = store._live()
    assert set(live) == {"snapshot-0000000004", "run5"}
    got = {r["reading_id"]: r["count"] for r in store.read().collect()}
    assert got == {0: 50.0, 1: 4.0, 2: 2.0}
    assert set(store.committed()) == {f"run{i}" for i in range(6)}


def test_readings_delivered_later_on_a_merged_date_are_kept(spark, sf0001):
    store = tables.current_store(spark, tempfile.mkdtemp(prefix="velocast-merge-"))
    dates = src.demand_train(spark, sf0001).select(F.to_date("loaded_at").alias("d")).distinct().orderBy("d").limit(5).collect()
    train = src.demand_train(spark, sf0001).where(F.to_date("loaded_at").isin([r.d for r in dates]))
    last = F.to_date("loaded_at") == dates[-1].d
    half = train.where(~last | (F.col("reading_id") % 2 == 0))
    assert 0 < half.count() < train.count()
    tables.merge_by_load_date(half, store)
    tables.merge_by_load_date(train, store)
    whole = tables.current_store(spark, tempfile.mkdtemp(prefix="velocast-merge-"))
    tables.merge_by_load_date(train, whole)
    assert_same_rows(store.read().select(*tables.CURRENT_COLUMNS), whole.read().select(*tables.CURRENT_COLUMNS).toPandas())


def test_large_table_is_dealt_over_more_partitions(spark, sf0001, monkeypatch):
    train = src.demand_train(spark, sf0001)
    expected = duckdb_result(sf0001, quality.DUPLICATE_DELIVERY_REPORT_SQL)
    monkeypatch.setattr(src, "PARTITION_BYTES", src.stored_bytes(train) // 19)
    assert src.dealt(train, "station_id", "datetime").rdd.getNumPartitions() == 20
    assert classify_training(train).rdd.getNumPartitions() == 20
    assert_same_rows(quality.duplicate_delivery_report(spark, sf0001), expected)
