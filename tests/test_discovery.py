import datetime as dt

from tripcast.plans.discovery import discovered_features, feature_totals


def test_columns_become_features_by_type(spark, scratch):
    rows = [
        ("a", "US", "x/y", dt.date(2014, 7, 4), 2.5, True),
        ("b", None, "x y", dt.date(2014, 7, 6), None, True),
        ("c", None, None, None, 4.0, None),
    ]
    users = spark.createDataFrame(rows, "id string, country_destination string, `a.b` string, day date, score double, other boolean")
    holidays = spark.createDataFrame([(dt.date(2014, 7, 4), "closure")], "holiday_date date, holiday_name string")
    table, names = discovered_features(users, holidays, f"{scratch}/features")
    assert table.count() == 3 and len(table.columns) == 2 + len(names)
    found = {r["feature"]: (r["column_name"], r["users"], r["total"]) for r in feature_totals(table, names).collect()}
    assert found["score"] == ("score", 2, 6.5)
    assert {f: found[f] for f in found if f.startswith("a.b")} == {f"a.b_{level}": ("a.b", 3, 1.0) for level in ("x/y", "x y", "NA")}
    assert found["day_holiday"] == ("day", 2, 2.0)  # a closure day and a Sunday
    assert found["day_na"] == ("day", 3, 1.0)
    assert found["day_wday_6"] == found["day_wday_1"] == found["day_wday_NA"] == ("day", 3, 1.0)
    assert found["day_yday"] == ("day", 2, 185.0 + 187.0)
    assert not any(f.startswith("other") for f in found)


def test_a_table_without_further_columns_has_no_features(spark, scratch):
    users = spark.createDataFrame([("a", "US")], "id string, country_destination string")
    holidays = spark.createDataFrame([], "holiday_date date, holiday_name string")
    assert feature_totals(*discovered_features(users, holidays, f"{scratch}/none")).count() == 0
