"""Reports on a log where one user and one seller each hold a third of all
rows (made-up rows), against brute-force answers computed in Python."""

from __future__ import annotations

import random

import pytest

from basketlens.plans import activity, features, rankings
from basketlens.sources import schemas


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        hot_user = i % 3 == 0
        hot_seller = i % 3 == 1
        user = 1 if hot_user else rng.randint(2, 400)
        seller = 7 if hot_seller else rng.randint(8, 60)
        item = seller * 1000 + rng.randint(0, 30)
        day = rng.choice(["1111", "1111", "1110", "0615", " 1111", None])
        action = rng.choice([0, 0, 0, 1, 2, 3, None, 9])
        rows.append((user, item, item % 17, seller, None if item % 11 == 0 else item % 50, day, action))
    # A third of the hot user's rows are exact copies of one row.
    rows += [rows[0]] * 500
    info = [(u, u % 9, u % 3) for u in range(1, 401)] + [(1, 2, 1)]
    return (
        rows,
        spark.createDataFrame(rows, schemas.USER_LOG).repartition(9),
        spark.createDataFrame(info, schemas.USER_INFO),
    )


def test_hot_sellers_under_skew(skewed):
    rows, log, _ = skewed
    counts, users = {}, {}
    for u, _, _, s, _, t, a in rows:
        if t == "1111" and a in (1, 2, 3):
            counts[s] = counts.get(s, 0) + 1
            users.setdefault(s, set()).add(u)
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    got = [(r.seller_id, r.n_events, r.n_users) for r in rankings.hot_sellers(log).orderBy("rank").collect()]
    assert got == [(s, n, len(users[s])) for s, n in want]


def test_seller_conversion_under_skew(skewed):
    rows, log, _ = skewed
    got = {r.seller_id: r for r in activity.seller_conversion(log).collect()}
    clickers, buyers = {}, {}
    for u, _, _, s, _, _, a in rows:
        if a == 0:
            clickers.setdefault(s, set()).add(u)
        if a == 2:
            buyers.setdefault(s, set()).add(u)
    for s, r in got.items():
        c, b = clickers.get(s, set()), buyers.get(s, set())
        assert (r.n_clickers, r.n_buyers) == (len(c), len(b))
        assert r.clicker_conversion == (pytest.approx(len(c & b) / len(c)) if c else None)


def test_pair_features_under_skew(skewed):
    rows, log, _ = skewed
    got = {(r.user_id, r.merchant_id): r for r in features.pair_features(log).collect()}
    per_pair = {}
    for row in rows:
        per_pair.setdefault((row[0], row[3]), []).append(row)
    key = max(per_pair, key=lambda k: len(per_pair[k]))
    hot = per_pair[key]
    assert key[0] == 1
    r = got[key]
    assert r.total_logs == len(hot)
    assert r.unique_item_ids == len({x[1] for x in hot})
    assert r.browse_days == len({x[5] for x in hot})


def test_merchant_features_under_skew(skewed):
    rows, log, _ = skewed
    train = log.sparkSession.createDataFrame([(1, 7, 1), (2, 999, 1)], schemas.TRAIN_PAIRS)
    got = {r.merchant_id: r for r in features.merchant_features(log, train).collect()}
    sold = [r for r in rows if r[3] == 7 and r[6] == 2]
    assert got[7].seller_size == len(sold)
    assert got[7].sell_brand == len({x[4] for x in sold})
    assert got[999].old_customer == 1 and got[999].seller_size == 0
