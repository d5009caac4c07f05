"""Small hand-built input tables written as Parquet into a test folder.

The rows are made up for the tests; expected values are derived by hand
from the feature rules.
"""

from __future__ import annotations

import datetime as dt

from tripcast.sources.csv_io import SESSIONS_SCHEMA, USERS_SCHEMA

USER_ROWS = [
    ("u1", "2014-01-03", 20140103101530, "2014-01-10", "MALE", 35.0, "basic", 0, "en", "direct", "direct", "untracked", "Web", "Mac Desktop", "Chrome", "US"),
    ("u2", "2014-01-05", 20140104235959, "", "-unknown-", None, "facebook", 0, "en", "direct", "direct", "untracked", "iOS", "iPhone", "Mobile Safari", "NDF"),
    ("u3", "2013-07-04", 20130701000001, "2013-08-01", "FEMALE", 1985.0, "google", 12, "en", "direct", "direct", "untracked", "Android", "Android Phone", "Chrome Mobile", "FR"),
    ("u4", "2013-06-30", 20130630235959, "", "MALE", 40.0, "basic", 0, "en", "direct", "direct", "untracked", "Web", "Windows Desktop", "IE", "NDF"),
    ("u5", "2014-03-12", 20140312080000, "", "OTHER", 105.0, "basic", 24, "en", "direct", "direct", "untracked", "Moweb", "Android Tablet", "Chromium", "other"),
]
TEST_USER_ROWS = [
    ("u6", "2014-07-01", 20140701120000, "", "FEMALE", 88.0, "weibo", 0, "en", "direct", "direct", "untracked", "Web", "iPad", "-unknown-"),
    ("u7", "2014-09-30", 20140930060708, "", "MALE", 2014.0, "basic", 0, "en", "direct", "direct", "untracked", "Web", "SmartPhone (Other)", "Opera Mini"),
]
SESSION_ROWS = [
    ("u1", "search", "click", "view_search_results", "Mac Desktop", 10.0),
    ("u1", "ajax_google_translate", "", "", "Mac Desktop", 30.0),
    ("u1", "receipt", "view", "guest_receipt", "iPhone", None),
    ("u1", "manage_listing", "submit", "update_listing", "iPhone", 200.0),
    ("u2", "show", "view", "p3", "iPhone", None),
    ("u3", "travel_plans_current", None, "your_trips", None, 5.0),
    ("u3", "message_to_host_focus", "click", "message_to_host_focus", "Android Phone", 8.0),
    ("u4", "search", "click", "view_search_results", "Windows Desktop", 7.0),
    (None, "search", "click", "view_search_results", "iPhone", 1.0),
]
HOLIDAY_ROWS = [(dt.date(2013, 7, 4), "Summer closure")]
HOLDOUT_ROWS = [("u6", "FR", "public"), ("u7", "US", "private")]


def write_tables(spark, folder: str, users=None, test_users=None, sessions=None, holidays=None, holdout=None) -> str:
    test_schema = USERS_SCHEMA.__class__([f for f in USERS_SCHEMA.fields if f.name != "country_destination"])
    spark.createDataFrame(users or USER_ROWS, USERS_SCHEMA).write.mode("overwrite").parquet(f"{folder}/train_users.parquet")
    spark.createDataFrame(test_users or TEST_USER_ROWS, test_schema).write.mode("overwrite").parquet(f"{folder}/test_users.parquet")
    spark.createDataFrame(sessions or SESSION_ROWS, SESSIONS_SCHEMA).write.mode("overwrite").parquet(f"{folder}/sessions.parquet")
    spark.createDataFrame(holidays or HOLIDAY_ROWS, "holiday_date date, holiday_name string").write.mode("overwrite").parquet(
        f"{folder}/holidays.parquet"
    )
    spark.createDataFrame(holdout or HOLDOUT_ROWS, "id string, country_destination string, board string").write.mode(
        "overwrite"
    ).parquet(f"{folder}/holdout_labels.parquet")
    return folder
