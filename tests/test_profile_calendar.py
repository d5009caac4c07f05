import pytest

from fixtures import write_tables
from tripcast.plans.features import kept_users
from tripcast.plans import encoding_jobs, profile_jobs

PROFILE = """id,age_wrong,age_105,age_2013,age_adj,gender,app_mobile,flow_typical,app_typical,device_desktop,device_android,device_phone,device_apple,device_iapple,device_tablet,browser_adj,browser_nontypical
u1,0,0,0,35,MALE,0,1,1,1,0,0,1,0,0,Chrome,1
u2,NA,NA,NA,NA,OTHER,1,1,1,0,0,1,1,1,0,Safari,0
u3,1,0,0,29,FEMALE,1,1,1,0,1,1,0,0,0,Chrome,0
u5,1,1,0,NA,OTHER,0,0,0,0,1,0,0,0,1,Chrome,1
u6,1,0,0,88,FEMALE,0,0,1,0,0,0,1,1,1,-unknown-,0
u7,1,0,1,NA,MALE,0,1,1,0,0,1,0,0,0,Opera,1"""

CALENDAR = """id,c_wday,c_weekend,c_holiday,c_day,c_season,f_wday,f_weekend,f_holiday,f_day,f_season,hour,minute,second,d_c_f,d_f_c
u1,6,1,0,3,0,6,1,0,3,0,10,15,30,0,0
u2,1,0,1,5,0,7,1,0,4,0,23,59,59,1,-1
u3,5,0,1,4,1,2,0,0,1,1,0,0,1,3,-3
u5,4,0,0,12,0,4,0,0,12,0,8,0,0,0,0
u6,3,0,0,1,1,3,0,0,1,1,12,0,0,0,0
u7,3,0,0,30,1,3,0,0,30,1,6,7,8,0,0"""


def _table(text):
    lines = text.strip().splitlines()
    header = lines[0].split(",")
    return {r.split(",")[0]: dict(zip(header, r.split(","))) for r in lines[1:]}


def _same(actual, expected):
    if expected == "NA":
        return actual is None
    if isinstance(actual, (int, float)) and not isinstance(actual, bool):
        return float(actual) == float(expected)
    return str(actual) == expected


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("users")))


def test_profile_flags_match_hand_derived_rows(spark, folder):
    rows = {r["id"]: r.asDict() for r in profile_jobs.profile_flags(spark, folder).collect()}
    expected = _table(PROFILE)
    assert set(rows) == set(expected), "u4 is removed by the recency cutoff"
    for uid, exp in expected.items():
        for col, value in exp.items():
            assert _same(rows[uid][col], value), (uid, col, rows[uid][col], value)


def test_calendar_features_match_hand_derived_rows(spark, folder):
    rows = {r["id"]: r.asDict() for r in encoding_jobs.calendar_features(spark, folder).collect()}
    for uid, exp in _table(CALENDAR).items():
        for col, value in exp.items():
            assert _same(rows[uid][col], value), (uid, col, rows[uid][col], value)


@pytest.mark.parametrize(
    "age,wrong,adj",
    [(13, 1, None), (14, 0, 14), (87, 0, 87), (90, 1, 90), (91, 1, None), (1899, 1, None),
     (1900, 1, 114), (2012, 1, 2), (2013, 1, None)],
)
def test_age_boundaries(spark, age, wrong, adj):
    from tripcast.functions import profile as pf
    from tripcast.plans.features import repaired_age

    row = spark.createDataFrame([(float(age),)], "age double").select(
        pf.out_of_range_flag("age", 14, 87).alias("age_wrong"), repaired_age().alias("age_adj")
    ).first()
    assert row["age_wrong"] == wrong
    assert row["age_adj"] == (None if adj is None else float(adj))


def test_bad_dates_and_midnights(spark, tmp_path):
    users = [
        ("b1", "2013/09/13", 20140101000000, "", "MALE", 30.0, "basic", 0, "en", "d", "d", "u", "Web", "iPad", "Safari", "US"),
        ("b2", " 2014-01-01", 20140101120000, "", "MALE", 30.0, "basic", 0, "en", "d", "d", "u", "Web", "iPad", "Safari", "US"),
        ("b3", "2013-02-31", 2014010112000, "", "MALE", 30.0, "basic", 0, "en", "d", "d", "u", "Web", "iPad", "Safari", "US"),
        ("b4", "2014-1-2", 20141301120000, "", "MALE", 30.0, "basic", 0, "en", "d", "d", "u", "Web", "iPad", "Safari", "US"),
    ]
    folder = write_tables(spark, str(tmp_path), users=users)
    dates = {r["id"]: r["account_date"] for r in profile_jobs.parse_account_date(spark, folder).collect()}
    assert dates["b1"] is None and dates["b2"] is None and dates["b3"] is None
    assert str(dates["b4"]) == "2014-01-02"
    stamps = {r["id"]: r["first_active"] for r in profile_jobs.parse_first_active(spark, folder).collect()}
    assert str(stamps["b1"]) == "2014-01-01 00:00:00", "an exact midnight is a valid stamp"
    assert stamps["b3"] is None and stamps["b4"] is None
    rejected = {(r["id"], r["reason"]) for r in profile_jobs.quarantine_bad_users(spark, folder).collect()}
    assert ("b3", "bad_account_date") in rejected and ("b3", "bad_first_active") in rejected
    assert ("b4", "bad_first_active") in rejected and ("b4", "bad_account_date") not in rejected


def test_recency_filter_reaches_the_stored_number(spark, data_root):
    users = [spark.read.parquet(f"{data_root}/sf0.001/{name}_users.parquet") for name in ("train", "test")]
    plan = kept_users(*users)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("GreaterThanOrEqual(timestamp_first_active,20130701000000)") == 2
