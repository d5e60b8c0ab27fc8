"""Late text files join the stored log and refresh only the days they touch."""

from __future__ import annotations

import os

import pytest

from basketlens.plans import rankings, storage
from basketlens.sources import log_lines, schemas
from tests.conftest import rows_of_spark


def deliver(folder, name, *lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("".join(f"{line}\n" for line in (log_lines.HEADER, *lines)))


def test_touched_days_are_ranked_once(spark, scratch, monkeypatch):
    # Made-up rows: item 7 leads on 1110 until late rows for item 8 arrive.
    log = spark.createDataFrame(
        [(1, 7, 1, 5, None, "1110", 2), (2, 7, 1, 5, None, "1110", 1), (2, 8, 1, 5, None, "1110", 3), (3, 9, 1, 5, None, "1111", 2)], schemas.USER_LOG
    )
    files, target = os.path.join(scratch, "late"), os.path.join(scratch, "late_target")
    deliver(files, "a.csv", "4,8,1,5,,1110,2", "4,8,1,5,,1110,2", "4,8,1,5,,1110,0", "broken", "5,7,1,5,,,2", "5,7,1,5,, 511,1")
    first = [(" 511", 1, 7, 1, 1), ("", 1, 7, 1, 1), ("1110", 1, 8, 3, 2), ("1110", 2, 7, 2, 0)]

    with monkeypatch.context() as stopped:
        stopped.setattr(storage, "hot_items_with_late_rows", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            storage.backfill_late_files(spark, log, files, target)
    assert rows_of_spark(storage.backfill_late_files(spark, log, files, target)) == first
    assert [r.line for r in log_lines.read_quarantine(spark, f"{target}/lines").collect()] == ["broken"]

    # With nothing new, nothing is ranked; a new file leaves other days alone.
    assert rows_of_spark(storage.backfill_late_files(spark, log.limit(0), files, target)) == first
    deliver(files, "b.csv", "6,9,1,5,,1111,1", "6,9,1,5,,,1")
    both = storage.backfill_late_files(spark, log, files, target)
    assert rows_of_spark(both) == sorted([*first, ("1111", 1, 9, 2, 1), ("", 2, 9, 1, 1)], key=repr)

    whole = log.unionByName(log_lines.read_loaded(spark, f"{target}/lines").select(*log.columns))
    assert rows_of_spark(both.drop("n_late")) == rows_of_spark(rankings.hot_items_by_day(whole))
