"""Point-in-time features, patterns, day ranges, groups, recommendations, calibration and the stored log, on small made-up logs."""

import os
from collections import Counter
from itertools import chain, combinations

import numpy as np
import pytest

from marketlens import schemas
from marketlens.models import calibration, merchant_history, recommend
from marketlens.plans import day_ranges, features, groups, history, patterns
from marketlens.sources import tables, user_store
from tests.helpers import data_dir


def log_of(spark, rows):
    """Rows of (user, item, merchant, day, action)."""
    return spark.createDataFrame([(u, i, 1, s, None, d, a) for u, i, s, d, a in rows], schemas.USER_LOG)


@pytest.fixture(scope="module")
def random_rows():
    rng = np.random.default_rng(3)
    days = ["1001", "1002", "1003", "1005", "1111", "1112", None]
    rows = [(int(rng.integers(40)), int(rng.integers(6)), int(rng.integers(4)), days[rng.integers(7)],
             [0, 0, 0, 1, 2, 2, 3, None][rng.integers(8)]) for _ in range(900)]
    return [*rows, *rows[:50], (99, None, None, "1001", 2)]


def test_later_rows_never_change_features_before_a_purchase(spark):
    pairs = spark.createDataFrame([(1, 7, 1), (2, 7, 0), (3, 7, 0)], schemas.TRAIN_PAIRS)
    none = spark.createDataFrame([], schemas.TEST_PAIRS)
    info = spark.createDataFrame([(1, 3, 0)], schemas.USER_INFO)
    early = [(1, 5, 7, "1001", 0), (1, 5, 7, "1001", 0), (1, None, 7, "1002", 3), (1, 5, 7, "1111", 2), (2, 5, 7, "1001", 0)]
    late = [(1, 8, 7, "1111", 0), (1, 9, 7, "1112", 2), (1, 9, 7, None, 0), (1, 9, 7, None, 2)]
    results = [history.features_before_first_purchase(pairs, none, info, log_of(spark, rows)).collect() for rows in (early, early + late)]
    found = [{r["user_id"]: tuple(r)[4:] for r in rows} for rows in results]
    assert found[0] == found[1] == {1: ("1111", 3, 0, 3, 2, 1, 2, 2, 0, 0, 1), 2: (None,) * 11, 3: (None,) * 11}


def test_time_to_return_counts_buyers_who_were_not_seen_long_enough(spark):
    rows = [(1, 1, 7, "0101", 2), (1, 1, 7, "0101", 2), (1, 1, 7, "0103", 2), (2, 1, 7, "0101", 2), (3, 1, 7, "0102", 2), (3, 1, 7, "0105", 2),
            (4, 1, 7, "0105", 2), (5, 1, 8, "0229", 2), (6, 1, 8, "0106", 2), (7, 1, None, "0101", 2), (7, 1, 9, "0107", 0)]
    got = sorted(map(tuple, history.time_to_return(log_of(spark, rows)).collect()))
    # Times at merchant 7: returns after 2 and 3 days; others are seen for 2 and 6 days.
    assert got == [(7, 0, 4, 0, 1.0), (7, 2, 4, 1, 0.75), (7, 3, 2, 1, 0.375), (8, 0, 1, 0, 1.0)]


def test_item_sets_equal_brute_force(spark, random_rows):
    baskets = {}
    for user, item, _, _, action in random_rows:
        if action == 2 and item is not None:
            baskets.setdefault(user, set()).add(item)
    counts = Counter(s for b in baskets.values() for n in range(1, 7) for s in combinations(sorted(b), n))
    total = len(baskets)
    expected = {",".join(map(str, s)): (len(s), n, n / total, n / total / np.prod([counts[i,] / total for i in s]))
                for s, n in counts.items() if len(s) > 1 and n >= max(2, total / 4)}
    got = {r["items"]: tuple(r)[1:] for r in patterns.items_bought_together(log_of(spark, random_rows), one_in=4).collect()}
    assert got.keys() == expected.keys() and len(got) > 5
    assert all(got[s] == pytest.approx(expected[s]) for s in got)
    assert patterns.items_bought_together(log_of(spark, [])).collect() == []


def test_paths_equal_brute_force(spark, random_rows):
    days, bought = {}, {}
    for user, item, _, day, action in random_rows:
        if item is not None and day is not None:
            days.setdefault((user, item), {}).setdefault(day, set()).add(action)
            if action == 2:
                bought[user, item] = min(day, bought.get((user, item), day))
    followed, buyers, total = Counter(), Counter(), 0
    for key, by_day in days.items():
        path = [s & {0, 1, 3} for d, s in sorted(by_day.items()) if d < bought.get(key, "9") and s & {0, 1, 3}]
        total += bool(path)
        seen = set()
        for picked in chain.from_iterable(combinations(path, n) for n in range(1, len(path) + 1)):
            grown = [()]
            for actions in picked:
                grown = [(*g, s) for g in grown for n in range(1, 4) for s in combinations(sorted(actions), n)]
            seen.update(grown)
        followed.update(seen)
        buyers.update(seen if key in bought else ())
    expected = {">".join(",".join(map(str, s)) for s in p): (len(p), n, buyers[p], buyers[p] / n)
                for p, n in followed.items() if n >= max(2, total / 50)}
    got = {r["pattern"]: tuple(r)[1:] for r in patterns.paths_to_purchase(log_of(spark, random_rows), one_in=50).collect()}
    assert got == expected and len(got) > 10
    assert patterns.paths_to_purchase(log_of(spark, [])).collect() == []


def test_paths_deal_the_log_out_once_and_pass_over_odd_rows(spark):
    # User 1 carts and clicks on one day, then buys; 2 buys before clicking; 3 never buys; 4 has no known action, 5 no day, 6 no item.
    rows = [(1, 1, 7, "1001", 1), (1, 1, 7, "1001", 0), (1, 1, 7, "1001", 0), (1, 1, 7, "0930", 3), (1, 1, 7, "1002", 2), (1, 1, 7, "1002", 0),
            (1, 1, 7, "1003", 2), (2, 1, 7, "1001", 2), (2, 1, 7, "1001", 0), (2, 1, 7, "1002", 0), (3, 1, 7, "", 0), (3, 1, 7, "1001", None),
            (3, 1, 7, "1002", 5), (4, 1, 7, "1001", None), (4, 1, 7, "1001", -1), (5, 1, 7, None, 0), (5, 1, 7, None, 2), (6, None, 7, "1001", 0)]
    found = patterns.paths(log_of(spark, rows + rows))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(user_id") == 1
    assert sorted(map(tuple, found.collect())) == [([1], 1, 0), ([8, 3], 1, 1)]


def test_day_ranges_come_from_stored_days_alone(spark, scratch, random_rows):
    store = os.path.join(scratch, "days")
    log = log_of(spark, random_rows)
    day_ranges.add_days(log.where("time_stamp < '1111'"), store)
    before = {r["day"]: r["buyers"] for r in day_ranges.read_days(spark, store).collect()}
    for _ in range(2):  # adding a delivery again changes nothing
        day_ranges.add_days(log.where("time_stamp >= '1111'"), store)
        stored = {r["day"]: r["buyers"] for r in day_ranges.read_days(spark, store).collect()}
        assert before.items() <= stored.items()
        bought = {(d, u) for u, _, _, d, a in random_rows if a == 2 and d}
        ends = sorted({d for d, _ in bought})
        exact = {(a, b): len({u for d, u in bought if a <= d <= b}) for a in ends for b in ends if a <= b}
        got = {(r[0], r[1]): r[2] for r in day_ranges.buyers_by_range(day_ranges.read_days(spark, store)).collect()}
        assert got.keys() == exact.keys() and all(abs(got[k] - exact[k]) <= 1 for k in got)
    many = log_of(spark, [(u, 1, 1, f"10{u % 20 + 10}", 2) for u in range(30_000)])
    day_ranges.add_days(many, f"{store}-many")
    total = day_ranges.buyers_by_range(day_ranges.read_days(spark, f"{store}-many")).where("first_day = '1010' and last_day = '1029'").first()
    assert abs(total["buyers"] - 30_000) < 0.06 * 30_000


def test_planted_merchant_groups_are_found(spark):
    rng = np.random.default_rng(8)
    rows = [(u, 1, int(rng.integers(8)) + 10 * (u % 3), "1001", 2) for u in range(400) for _ in range(4)]
    rows += [(u, 1, int(rng.integers(30)), "1001", 2) for u in range(40)] + [(900, 1, 500, None, 2), (900, 1, 501, None, 2), (901, 1, 700, None, 2)]
    found = {r["seller_id"]: (r["group_id"], r["members"]) for r in groups.merchant_groups(log_of(spark, rows)).collect()}
    assert all(found[s] == found[s // 10 * 10] for s in range(30) if s % 10 < 8) and len({found[s][0] for s in (0, 10, 20)}) == 3
    members = {g: [s for s in found if found[s][0] == g] for g, _ in found.values()}
    assert all(found[s] == (min(members[g]), len(members[g])) for g in members for s in members[g])
    assert found[500] == found[501] == (500, 2) and 700 not in found
    assert groups.merchant_groups(log_of(spark, [])).collect() == []


def test_recommendations_find_more_purchases_than_popularity(spark):
    log = tables.read_user_log(spark, data_dir("sf0.01"))
    best = recommend.recommend_merchants(log).persist()
    found = recommend.purchases_found(log, best).first()
    assert found["share"] > 2 * found["popularity_share"] > 0
    by_user = {}
    for r in sorted(best.collect(), key=lambda r: r["rank"]):
        by_user.setdefault(r["user_id"], []).append((-r["score"], r["seller_id"]))
    assert all(len({s for _, s in b}) == 10 and b == sorted(b) for b in by_user.values())
    few = recommend.recommend_merchants(log_of(spark, [(1, 1, 7, "1001", 0), (2, 1, 8, "1002", 0), (3, 1, 9, "1111", 2), (3, 1, 9, None, 2)]))
    assert sorted((r["user_id"], r["seller_id"]) for r in few.collect()) == [(1, 7), (1, 8), (2, 7), (2, 8)]


def rising_fit(points):
    """The non-decreasing values closest to the labels of sorted (score, label) points."""
    means = [[np.mean([y for s, y in points if s == score]), sum(s == score for s, _ in points), 1] for score in sorted({s for s, _ in points})]
    merged = []
    for m in means:
        merged.append(m)
        while len(merged) > 1 and merged[-2][0] >= merged[-1][0]:
            (a, n, i), (b, m_, j) = merged[-2:]
            merged[-2:] = [[(a * n + b * m_) / (n + m_), n + m_, i + j]]
    return [v for v, _, k in merged for _ in range(k)]


def test_calibration_ignores_a_pairs_own_label(spark):
    rng = np.random.default_rng(9)
    rows = [(u, 1, int(rng.random() < u % 23 / 30), u % 5, (u % 23) / 23) for u in range(200)]
    columns = "user_id long, merchant_id long, label int, fold int, score double"
    new = spark.createDataFrame([(1000 + i, 1, None, None, s) for i, s in enumerate((-1.0, 0.0, 0.5, 0.99, 2.0))], columns)

    def calibrated(rows):
        return {r["user_id"]: r["calibrated"] for r in calibration.calibrate_folds(spark.createDataFrame(rows, columns), new).collect()}

    got = calibrated(rows)
    others = [(s, y) for _, _, y, f, s in rows if f != 2]
    at = sorted({s for s, _ in others})
    assert all(got[u] == pytest.approx(np.interp(s, at, rising_fit(others))) for u, _, _, f, s in rows if f == 2)
    everyone = [(s, y) for _, _, y, _, s in rows]
    assert got[1002] == pytest.approx(np.interp(0.5, sorted({s for s, _ in everyone}), rising_fit(everyone)))
    changed = calibrated([(u, m, 1 - y if u == 7 else y, f, s) for u, m, y, f, s in rows])
    assert all(changed[u] == got[u] for u, _, _, f, _ in rows if f == 2)
    assert all(r["pairs"] > 0 for r in calibration.reliability(spark.createDataFrame(rows, columns).selectExpr("*", "score as calibrated")).collect())


def test_stored_log_keeps_rows_and_needs_no_shuffle(spark, scratch):
    folder = data_dir("odd")
    log, path = tables.read_user_log(spark, folder), os.path.join(scratch, "store")
    name = "log_" + os.path.basename(scratch).replace("-", "_")
    user_store.open_store(spark, path, name, buckets=4)
    user_store.add_delivery(log.where("time_stamp < '1111'"), name, "first")
    files = {f for f in os.listdir(os.path.join(path, "delivery=first"))}
    for _ in range(2):
        user_store.add_delivery(log.where("time_stamp is null or time_stamp >= '1111'"), name, "second")
        stored = user_store.read_log(spark, name)
        assert stored.exceptAll(log).isEmpty() and log.exceptAll(stored).isEmpty()
    assert files == {f for f in os.listdir(os.path.join(path, "delivery=first"))}

    user_store.open_store(spark, path, f"{name}_again", buckets=4)  # as a later session would
    pairs = [tables.read_train_pairs(spark, folder), tables.read_test_pairs(spark, folder), tables.read_user_info(spark, folder)]
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = user_store.pair_features(*pairs, f"{name}_again")
        plan = got._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    join = next(i for i, line in enumerate(plan) if "array_contains(wanted" in line)
    scan = next(i for i, line in enumerate(plan) if "Bucketed: true" in line)
    counting = next(i for i, line in enumerate(plan) if "HashAggregate(keys=[user_id" in line and "seller_id" in line)
    assert counting < join < scan and not any("Exchange" in line for line in plan[counting:scan])
    expected = features.pair_features(*pairs, log)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_merchant_history_leaves_out_a_pairs_own_fold(spark):
    rng = np.random.default_rng(12)
    rows = [("train", u, int(rng.integers(6)), None) for u in range(400)] + [("test", 1000 + m, m, None) for m in range(8)]
    rows = [(s, u, m, int(rng.random() < m / 6) if s == "train" else None, *(int(x) for x in rng.integers(0, 9, 10))) for s, u, m, _ in rows]
    schema = "split string, user_id bigint, merchant_id bigint, label int, " + ", ".join(f"{c} int" for c in schemas.FEATURES)

    def scored(rows):
        return {r["user_id"]: r for r in merchant_history.score_with_merchant_history(spark.createDataFrame(rows, schema)).collect()}

    got = scored(rows)
    labels = {u: (m, y) for _, u, m, y, *_ in rows if y is not None}
    for user, r in got.items():
        others = [y for u, (m, y) in labels.items() if m == r["merchant_id"] and got[u]["fold"] != r["fold"]]
        assert (r["merchant_pairs"], r["merchant_repeats"]) == (len(others), sum(others)) and 0 <= r["prob"] <= 1
    assert len(got) == len(rows) and got[1005]["prob"] > 0.6 > 0.3 > got[1000]["prob"]
    changed = scored([(s, u, m, 1 - y if y is not None and got[u]["fold"] == 3 else y, *x) for s, u, m, y, *x in rows])
    assert all(changed[u]["prob"] == pytest.approx(r["prob"], abs=1e-9) for u, r in got.items() if r["fold"] == 3)
    assert changed[1000]["prob"] != got[1000]["prob"]
