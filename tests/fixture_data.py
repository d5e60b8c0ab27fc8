"""A tiny hand-made shop log on which every pair of report variants differs.

All rows are made up for the tests. User 3 has a blank gender, user 4 a
blank age, user 5 the unknown codes, user 8 no events and user 9 no
profile. The log has a repeated row, a blank brand, an unknown action (9),
a March event, a seller with no sales (700) and a user who buys only on
another day (10).
"""

from __future__ import annotations

import os

from basketlens.sources import schemas

USER_INFO = [
    (1, 1, 1),
    (2, 2, 0),
    (3, 3, None),
    (4, None, 0),
    (5, 0, 2),
    (6, 7, 1),
    (7, 8, 0),
    (8, 4, 1),
    (10, 5, 0),
]

USER_LOG = [
    (1, 100, 10, 500, 70, "1111", 2),
    (1, 100, 10, 500, 70, "1111", 2),
    (1, 101, 11, 500, None, "1111", 2),
    (1, 100, 10, 500, 70, "0615", 0),
    (1, 102, 10, 500, 70, "0820", 3),
    (2, 101, 11, 500, None, "1111", 1),
    (2, 200, 20, 600, 80, "1111", 2),
    (2, 300, 30, 700, 90, "1111", 9),
    (3, 200, 20, 600, 80, "1111", 2),
    (4, 200, 20, 600, 80, "1111", 3),
    (4, 201, 20, 600, 81, "1111", 2),
    (5, 100, 10, 500, 70, "1111", 2),
    (6, 201, 20, 600, 81, "1111", 2),
    (7, 201, 20, 600, 81, "1111", 2),
    (9, 300, 30, 700, 90, "1111", 3),
    (10, 300, 30, 700, 90, "1111", 0),
    (10, 200, 20, 600, 80, "1110", 2),
    (10, 300, 30, 700, 90, "0315", 0),
]

TRAIN_PAIRS = [(1, 500, 1), (2, 600, 0), (4, 600, 1), (8, 800, 0), (9, 700, 0)]
TEST_PAIRS = [(3, 500, None), (10, 700, None)]

TABLE_ROWS = {
    "user_info": USER_INFO,
    "user_log": USER_LOG,
    "train_pairs": TRAIN_PAIRS,
    "test_pairs": TEST_PAIRS,
}


def frames(spark):
    return {name: spark.createDataFrame(rows, schemas.TABLES[name]) for name, rows in TABLE_ROWS.items()}


def write_tables(spark, folder: str) -> str:
    """Writes the fixture as <folder>/<table>.parquet and returns the folder."""
    for name, df in frames(spark).items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
