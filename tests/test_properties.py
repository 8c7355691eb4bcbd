"""Property tests on generated logs: brute-force agreement and invariance to
row order and partitioning. All generated rows are made up for the tests."""

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens import schemas
from marketlens.operators import aggregates
from marketlens.plans import demographics, rankings

DAYS = ["1111", "1110", "0511", None]
log_rows = st.lists(st.tuples(
    st.integers(1, 12),                                   # user_id
    st.one_of(st.none(), st.integers(1, 9)),              # item_id
    st.one_of(st.none(), st.integers(1, 4)),              # cat_id
    st.one_of(st.none(), st.integers(1, 5)),              # seller_id
    st.one_of(st.none(), st.integers(1, 3)),              # brand_id
    st.sampled_from(DAYS),                                # time_stamp
    st.one_of(st.none(), st.integers(0, 4)),              # action_type, 4 is an unknown code
), min_size=1, max_size=60)
profile_rows = st.lists(st.tuples(
    st.integers(1, 12),
    st.one_of(st.none(), st.integers(0, 8)),
    st.one_of(st.none(), st.integers(0, 2)),
), max_size=15, unique_by=lambda r: r[0])

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=log_rows)
def test_hottest_items_matches_brute_force_in_any_order(spark, rows):
    counts = Counter(r[1] for r in rows if r[5] == "1111" and r[6] in (1, 2, 3) and r[1] is not None)
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    df = spark.createDataFrame(rows, schemas.USER_LOG)
    got = [(r.item_id, r.actions) for r in rankings.hottest_items(df).collect()]
    shuffled = spark.createDataFrame(list(reversed(rows)), schemas.USER_LOG).repartition(3)
    again = [(r.item_id, r.actions) for r in rankings.hottest_items(shuffled).collect()]
    assert got == expected == again


@SETTINGS
@given(rows=log_rows)
def test_pair_activity_matches_brute_force(spark, rows):
    groups = defaultdict(list)
    for r in rows:
        if r[3] is not None:
            groups[(r[0], r[3])].append(r)
    df = spark.createDataFrame(rows, schemas.USER_LOG).where("seller_id IS NOT NULL")
    got = {(r.user_id, r.seller_id): r for r in aggregates.pair_activity(df).collect()}
    assert set(got) == set(groups)
    for key, rs in groups.items():
        g = got[key]
        assert g.total_logs == len(rs)
        assert g.browse_items == len({r[1] for r in rs})
        assert g.browse_categories == len({r[2] for r in rs})
        assert g.browse_days == len({r[5] for r in rs})
        counts = [sum(1 for r in rs if r[6] == code) for code in range(4)]
        assert [g.click, g.shopping_cart, g.buy, g.favourite] == counts
        if all(r[6] in (0, 1, 2, 3) for r in rs):
            assert sum(counts) == g.total_logs


@SETTINGS
@given(rows=log_rows, profiles=profile_rows)
def test_shares_sum_to_one_hundred_and_count_each_buyer_once(spark, rows, profiles):
    log = spark.createDataFrame(rows, schemas.USER_LOG)
    info = spark.createDataFrame(profiles + profiles[:3], schemas.USER_INFO)
    buyers = {r[0] for r in rows if r[5] == "1111" and r[6] == 2}
    gender = {p[0]: p[2] for p in profiles}
    share = demographics.buyer_gender_share(log, info).collect()
    male = sum(1 for u in buyers if gender.get(u) == 1)
    female = sum(1 for u in buyers if gender.get(u) == 0)
    assert [(r.gender, r.buyers) for r in share] == [(1, male), (0, female)]
    if male + female:
        assert abs(sum(r.pct for r in share) - 100) <= 0.01
        exact = 100 * male / (male + female)
        assert abs(share[0].pct - exact) <= 0.005 + 1e-9
    else:
        assert all(r.pct is None for r in share)
