"""Running reports over log rows arriving in several files, with a stop and
restart in between and late rows for earlier days."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from basketlens.plans import activity, demographics, rankings
from basketlens.sources import schemas
from basketlens.streaming import running
from tests import fixture_data


_ARROW_LOG = pa.schema(
    [
        ("user_id", pa.int64()),
        ("item_id", pa.int64()),
        ("cat_id", pa.int64()),
        ("seller_id", pa.int64()),
        ("brand_id", pa.int64()),
        ("time_stamp", pa.string()),
        ("action_type", pa.int32()),
    ]
)


def _write_part(spark, folder, name, rows):
    """One arriving Parquet file named <name>.parquet."""
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schemas.LOG_COLUMNS, r)) for r in rows], schema=_ARROW_LOG)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_restart_and_late_rows(spark, scratch):
    source = os.path.join(scratch, "stream_source")
    root = os.path.join(scratch, "stream_state")
    log = fixture_data.USER_LOG
    info_dir = os.path.join(scratch, "stream_info")
    fixture_data.write_tables(spark, info_dir)
    _write_part(spark, source, "part_a", log[:8])
    _write_part(spark, source, "part_b", log[8:14])

    def run_all():
        return {
            "hot": running.run_hot_items(spark, source, root=f"{root}/hot", pattern="part_*"),
            "days": running.run_daily_action_counts(spark, source, root=f"{root}/days", pattern="part_*"),
            "sellers": running.run_seller_daily_engagement(spark, source, root=f"{root}/sellers", pattern="part_*"),
            "items": running.run_item_day_counts(spark, source, root=f"{root}/items", pattern="part_*"),
        }

    run_all()
    # Late rows for 1111 and for earlier days arrive after the stop.
    _write_part(spark, source, "part_c", log[14:] + [log[0], (1, 102, 10, 500, 70, "0820", 3)])
    final = run_all()
    full = spark.createDataFrame(log + [log[0], (1, 102, 10, 500, 70, "0820", 3)], schemas.USER_LOG)
    assert _rows(final["hot"]) == _rows(rankings.hot_items(full))
    assert _rows(final["days"]) == _rows(activity.daily_action_counts(full))
    assert _rows(final["sellers"]) == _rows(activity.seller_daily_engagement(full))
    # A rerun with nothing new changes nothing.
    assert _rows(running.run_hot_items(spark, source, root=f"{root}/hot", pattern="part_*")) == _rows(final["hot"])


def test_profiles_as_fixed_table(spark, scratch):
    folder = os.path.join(scratch, "stream_fixture")
    fixture_data.write_tables(spark, folder)
    tables = fixture_data.frames(spark)
    root = os.path.join(scratch, "stream_fixture_state")
    young = running.run_young_sellers(spark, folder, root=f"{root}/young")
    assert _rows(young) == _rows(rankings.young_sellers(tables["user_log"], tables["user_info"]))
    genders = running.run_day_buyers_by_gender(spark, folder, root=f"{root}/genders")
    assert _rows(genders) == _rows(demographics.buyers_by_gender_per_day(tables["user_log"], tables["user_info"]))


def test_compaction_keeps_the_current_table(spark, scratch):
    from basketlens.streaming import changelog

    source = os.path.join(scratch, "compact_source")
    root = os.path.join(scratch, "compact_state")
    log = fixture_data.USER_LOG
    _write_part(spark, source, "part_a", log[:9])
    running.run_item_day_counts(spark, source, root=root, pattern="part_*")
    changes = f"{root}/changes"
    changelog.compact(spark, changes, ["time_stamp", "item_id"], running.ITEM_DAY_COUNTS, upto_batch=0)
    _write_part(spark, source, "part_b", log[9:] + [log[0]])
    after = running.run_item_day_counts(spark, source, root=root, pattern="part_*")
    full = spark.createDataFrame(log + [log[0]], schemas.USER_LOG)
    want = running.item_day_counts_stream(full)
    assert _rows(after) == _rows(want)
    changelog.compact(spark, changes, ["time_stamp", "item_id"], running.ITEM_DAY_COUNTS, upto_batch=1)
    again = changelog.current(spark, changes, ["time_stamp", "item_id"], running.ITEM_DAY_COUNTS)
    assert _rows(again) == _rows(want)


def test_long_running_query_keeps_the_table_current(spark, scratch):
    from basketlens.streaming import changelog

    source = os.path.join(scratch, "live_source")
    root = os.path.join(scratch, "live_state")
    _write_part(spark, source, "part_a", fixture_data.USER_LOG[:10])
    stream = running.hot_item_counts_stream(changelog.log_stream(spark, source, "part_*"))
    handle = changelog.start(
        stream, "live_hot_items", changelog.batch_writer(f"{root}/changes"), f"{root}/checkpoint", "1 second"
    )
    try:
        handle.processAllAvailable()
        _write_part(spark, source, "part_b", fixture_data.USER_LOG[10:])
        handle.processAllAvailable()
    finally:
        handle.stop()
    counts = changelog.current(spark, f"{root}/changes", ["item_id"], running.ITEM_COUNTS)
    full = spark.createDataFrame(fixture_data.USER_LOG, schemas.USER_LOG)
    assert _rows(running.hot_items_from_counts(counts)) == _rows(rankings.hot_items(full))
