import datetime as dt

from fixtures import SESSION_ROWS, TEST_USER_ROWS, USER_ROWS
from tripcast.plans import activity_jobs, profile_jobs
from tripcast.sources.csv_io import import_raw_csv


def _csv(path, header, rows):
    def field(v):
        if v is None:
            return "NA"
        s = str(v)
        return '"' + s.replace('"', '""') + '"' if any(ch in s for ch in ',"\n') else s

    with open(path, "w") as out:
        out.write(",".join(header) + "\n")
        for row in rows:
            out.write(",".join(field(v) for v in row) + "\n")
    return path


def test_raw_csv_import_feeds_the_jobs(spark, tmp_path):
    users_header = ["id", "date_account_created", "timestamp_first_active", "date_first_booking", "gender", "age",
                    "signup_method", "signup_flow", "language", "affiliate_channel", "affiliate_provider",
                    "first_affiliate_tracked", "signup_app", "first_device_type", "first_browser"]
    train = _csv(tmp_path / "train_users.csv", users_header + ["country_destination"], USER_ROWS)
    test = _csv(tmp_path / "test_users.csv", users_header, TEST_USER_ROWS)
    sessions = _csv(tmp_path / "sessions.csv",
                    ["user_id", "action", "action_type", "action_detail", "device_type", "secs_elapsed"], SESSION_ROWS)
    holidays = spark.createDataFrame([(dt.date(2013, 7, 4), "Summer closure")], "holiday_date date, holiday_name string")
    folder = import_raw_csv(spark, str(train), str(test), str(sessions), str(tmp_path / "tables"), holidays=holidays)
    kept = {r["id"] for r in profile_jobs.recency_filter(spark, folder).collect()}
    assert kept == {"u1", "u2", "u3", "u5", "u6", "u7"}
    stats = {r["id"]: r for r in activity_jobs.session_statistics(spark, folder).collect()}
    assert stats["u1"]["sessions_nb"] == 4 and stats["u1"]["secs_med"] == 30.0
    assert stats["u3"]["device_type_nb"] == 2
