"""SQL stating the expected result of each job (DuckDB dialect).

Each entry runs over the input tables registered as views under their
names and returns the same rows as the Spark job of the same name. Tests
compare the two; the SQL is written independently of the Spark plans.
"""

from __future__ import annotations

from tripcast.functions import vocab
from tripcast.operators import activity as act


def _q(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


def _in(values) -> str:
    return "(" + ", ".join(_q(v) for v in values) + ")"


USER_COLUMNS = (
    "id, date_account_created, timestamp_first_active, date_first_booking, gender, age, signup_method, "
    "signup_flow, language, affiliate_channel, affiliate_provider, first_affiliate_tracked, signup_app, "
    "first_device_type, first_browser"
)

STACKED = f"""stacked AS (
    SELECT 'train_users' AS source, {USER_COLUMNS}, country_destination FROM train_users
    UNION ALL
    SELECT 'test_users' AS source, {USER_COLUMNS}, CAST(NULL AS VARCHAR) AS country_destination FROM test_users
)"""

PARSED = STACKED + """,
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(date_account_created, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             THEN CAST(try_strptime(date_account_created, '%Y-%m-%d') AS DATE) END AS account_date,
        CASE WHEN timestamp_first_active BETWEEN 10000000000000 AND 99999999999999
             THEN try_strptime(CAST(timestamp_first_active AS VARCHAR), '%Y%m%d%H%M%S') END AS first_active
    FROM stacked
),
dated AS (SELECT *, CAST(first_active AS DATE) AS first_active_date FROM parsed)"""

KEPT = PARSED + f""",
kept AS (SELECT * FROM dated WHERE first_active_date >= DATE '{vocab.RECENCY_CUTOFF}')"""


def _fold_browser(col: str = "first_browser") -> str:
    whens = " ".join(f"WHEN {col} IN {_in(v)} THEN {_q(f)}" for f, v in vocab.BROWSER_FAMILIES)
    return f"CASE {whens} ELSE {col} END"


def _flag(cond: str) -> str:
    return f"CAST(COALESCE({cond}, false) AS INTEGER)"


def _null_flag(cond: str) -> str:
    return f"CAST({cond} AS INTEGER)"


def _age_adj(col: str = "age") -> str:
    return (f"CASE WHEN {col} >= {vocab.AGE_REPAIR_LOW} AND {col} <= {vocab.AGE_REPAIR_HIGH} THEN {col} "
            f"WHEN {col} >= {vocab.AGE_BIRTH_YEAR_LOW} AND {col} < {vocab.AGE_BIRTH_YEAR_HIGH} "
            f"THEN {vocab.AGE_BASE_YEAR} - {col} END")


def _flow_typical() -> str:
    terms = " OR ".join(
        f"(COALESCE(signup_method IN {_in(m)}, false) AND COALESCE(signup_flow = {f}, false))"
        for m, f in vocab.TYPICAL_SIGNUP_FLOWS
    )
    return f"CAST(({terms}) AS INTEGER)"


def _app_typical() -> str:
    terms = " OR ".join(
        f"(COALESCE(signup_app = {_q(a)}, false) AND COALESCE(first_device_type IN {_in(d)}, false))"
        for a, d in vocab.TYPICAL_APP_DEVICES
    )
    return f"CAST(({terms}) AS INTEGER)"


def _nontypical(adj: str) -> str:
    allowed = " OR ".join(
        f"(first_device_type = {_q(d)} AND {adj} IN {_in(b)})" for d, b in vocab.TYPICAL_DEVICE_BROWSERS
    )
    return f"CASE WHEN {adj} IS NULL THEN NULL WHEN {adj} = {_q(vocab.BROWSER_UNKNOWN)} OR {allowed} THEN 0 ELSE 1 END"


PROFILE_SELECT = f"""
    {_null_flag(f"age < {vocab.AGE_FLAG_LOW} OR age > {vocab.AGE_FLAG_HIGH}")} AS age_wrong,
    {_null_flag(f"age = {vocab.AGE_SENTINEL}")} AS age_105,
    {_null_flag(f"age >= {vocab.AGE_BIRTH_YEAR_FLAG}")} AS age_2013,
    {_age_adj()} AS age_adj,
    CASE WHEN gender = '-unknown-' THEN 'OTHER' ELSE gender END AS gender,
    {_flag(f"signup_app IN {_in(vocab.MOBILE_APPS)}")} AS app_mobile,
    {_flag(f"first_device_type IN {_in(vocab.APPLE_DEVICES)}")} AS device_apple,
    {_flag(f"first_device_type IN {_in(vocab.IOS_DEVICES)}")} AS device_iapple,
    {_flag(f"first_device_type IN {_in(vocab.TABLET_DEVICES)}")} AS device_tablet,
    {_flow_typical()} AS flow_typical,
    {_app_typical()} AS app_typical,
    {_null_flag("strpos(first_device_type, 'Desktop') > 0")} AS device_desktop,
    {_null_flag("strpos(first_device_type, 'Android') > 0")} AS device_android,
    {_null_flag("strpos(first_device_type, 'Phone') > 0")} AS device_phone,
    {_fold_browser()} AS browser_adj,
    {_nontypical(_fold_browser())} AS browser_nontypical"""

HOLIDAY = "(SELECT DISTINCT CAST(holiday_date AS DATE) FROM holidays WHERE holiday_date IS NOT NULL)"


def _holiday(d: str) -> str:
    return f"CASE WHEN {d} IS NULL THEN NULL WHEN dayofweek({d}) = 0 OR {d} IN {HOLIDAY} THEN 1 ELSE 0 END"


def _weekend(d: str) -> str:
    return f"CAST((dayofweek({d}) + 1) IN (6, 7) AS INTEGER)"


def _season(d: str) -> str:
    return f"CAST(COALESCE(month({d}) IN (7, 8, 9), false) AS INTEGER)"


CALENDAR_SELECT = f"""
    CAST(dayofweek(account_date) + 1 AS VARCHAR) AS c_wday, {_weekend('account_date')} AS c_weekend,
    {_holiday('account_date')} AS c_holiday, CAST(day(account_date) AS INTEGER) AS c_day,
    {_season('account_date')} AS c_season,
    CAST(dayofweek(first_active_date) + 1 AS VARCHAR) AS f_wday, {_weekend('first_active_date')} AS f_weekend,
    {_holiday('first_active_date')} AS f_holiday, CAST(day(first_active_date) AS INTEGER) AS f_day,
    {_season('first_active_date')} AS f_season,
    CAST(hour(first_active) AS INTEGER) AS hour, CAST(minute(first_active) AS INTEGER) AS minute,
    CAST(second(first_active) AS INTEGER) AS second,
    CAST(date_diff('day', first_active_date, account_date) AS INTEGER) AS d_c_f,
    CAST(date_diff('day', account_date, first_active_date) AS INTEGER) AS d_f_c"""

CATEGORICAL_COLUMNS = [
    "gender", "signup_method", "signup_flow_factor", "language", "affiliate_channel", "affiliate_provider",
    "first_affiliate_tracked", "signup_app", "first_device_type", "first_browser", "browser_adj",
    "account_wday", "first_active_wday",
]

# Categorical columns as the encoding sees them.
CATEGORICAL = f"""categorical AS (
    SELECT id,
        CASE WHEN gender = '-unknown-' THEN 'OTHER' ELSE gender END AS gender,
        signup_method, CAST(signup_flow AS VARCHAR) AS signup_flow_factor, language, affiliate_channel,
        affiliate_provider, first_affiliate_tracked, signup_app, first_device_type, first_browser,
        {_fold_browser()} AS browser_adj,
        CAST(dayofweek(account_date) + 1 AS VARCHAR) AS account_wday,
        CAST(dayofweek(first_active_date) + 1 AS VARCHAR) AS first_active_wday
    FROM kept
),
long_levels AS (
    {" UNION ALL ".join(f"SELECT id, '{c}' AS column_name, {c} AS level FROM categorical" for c in CATEGORICAL_COLUMNS)}
),
freq AS (SELECT column_name, level, COUNT(*) AS users FROM long_levels GROUP BY ALL),
threshold AS (SELECT {vocab.RARE_SHARE} * COUNT(*) AS t FROM kept),
pooled AS (
    SELECT l.id, l.column_name,
        CASE WHEN f.users < (SELECT t FROM threshold) THEN 'Z_RARE' ELSE l.level END AS pooled
    FROM long_levels l JOIN freq f ON l.column_name = f.column_name AND l.level IS NOT DISTINCT FROM f.level
)"""


def _share_sql(spec: act.ShareSpec) -> str:
    col = spec.column
    if spec.kind == "equals":
        match = f"{col} = {_q(spec.values[0])}"
    elif spec.kind == "in":
        match = f"{col} IN {_in(spec.values)}"
    else:
        match = f"strpos({col}, {_q(spec.values[0])}) > 0"
    share = f"CAST(count_if(COALESCE({match}, false)) AS DOUBLE) / COUNT(*)"
    if spec.propagate_nulls:
        share = f"CASE WHEN count_if({col} IS NULL) > 0 THEN NULL ELSE {share} END"
    return f"{share} AS {spec.name}"


def _kept_shares(specs) -> str:
    cols = ",\n    ".join(_share_sql(s) for s in specs)
    return f"""WITH {KEPT}
SELECT user_id AS id,
    {cols}
FROM sessions WHERE user_id IN (SELECT id FROM kept)
GROUP BY user_id"""


SESSION_STATS = """SELECT user_id,
    COUNT(*) AS sessions_nb,
    CAST(COUNT(DISTINCT device_type) + MAX(CASE WHEN device_type IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS device_type_nb,
    MIN(secs_elapsed) AS secs_min, MAX(secs_elapsed) AS secs_max,
    CAST(median(secs_elapsed) AS DOUBLE) AS secs_med,
    MAX(secs_elapsed) - MIN(secs_elapsed) AS secs_range
FROM sessions WHERE user_id IS NOT NULL GROUP BY user_id"""

LABELS = """labels AS (
    SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_index
    FROM (SELECT DISTINCT country_destination AS label FROM kept WHERE country_destination IS NOT NULL)
)"""

STAND_IN = KEPT + ",\n" + LABELS + """,
pair_counts AS (
    SELECT signup_app, first_device_type, country_destination AS label, COUNT(*) AS n
    FROM kept WHERE country_destination IS NOT NULL GROUP BY ALL
),
scored AS (
    SELECT u.id, l.label_index, l.label, COALESCE(p.n, 0) AS score
    FROM kept u CROSS JOIN labels l
    LEFT JOIN pair_counts p ON p.signup_app = u.signup_app AND p.first_device_type = u.first_device_type
        AND p.label = l.label
    WHERE u.country_destination IS NULL
),
ranked AS (
    SELECT id, label_index, label,
        CAST(row_number() OVER (PARTITION BY id ORDER BY score DESC, label_index) AS INTEGER) AS rank
    FROM scored
),
stand_in AS (SELECT id, rank, label AS country FROM ranked WHERE rank <= 5)"""

HOLDOUT_GAINS = """gains AS (
    SELECT h.id, h.board, h.country_destination,
        COALESCE(1.0 / log2(r.rank + 1), 0.0) AS gain,
        CASE WHEN t.country IS NOT NULL AND t.country = h.country_destination THEN 0 ELSE 1 END AS wrong
    FROM holdout_labels h
    LEFT JOIN stand_in r ON r.id = h.id AND r.country = h.country_destination
    LEFT JOIN stand_in t ON t.id = h.id AND t.rank = 1
)"""

_P0 = "1.0 / (SELECT COUNT(*) FROM labels)"

STUMP = KEPT + ",\n" + LABELS + f""",
rows_ AS (SELECT {_age_adj()} AS x, country_destination AS label FROM kept WHERE country_destination IS NOT NULL),
per AS (
    SELECT l.label AS class, r.x,
        SUM({_P0} - CASE WHEN r.label = l.label THEN 1.0 ELSE 0.0 END) AS g,
        SUM(2.0 * ({_P0}) * (1.0 - {_P0})) AS h
    FROM rows_ r CROSS JOIN labels l GROUP BY ALL
),
totals AS (
    SELECT class, SUM(g) AS G, SUM(h) AS H,
        SUM(CASE WHEN x IS NULL THEN g ELSE 0 END) AS Gm, SUM(CASE WHEN x IS NULL THEN h ELSE 0 END) AS Hm
    FROM per GROUP BY class
),
steps AS (
    SELECT class, x, SUM(g) OVER w AS cg, SUM(h) OVER w AS ch, lead(x) OVER (PARTITION BY class ORDER BY x) AS nx
    FROM per WHERE x IS NOT NULL
    WINDOW w AS (PARTITION BY class ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
cand AS (
    SELECT s.class, (s.x + s.nx) / 2 AS threshold, m.missing_left,
        s.cg + CASE WHEN m.missing_left THEN t.Gm ELSE 0 END AS GL,
        s.ch + CASE WHEN m.missing_left THEN t.Hm ELSE 0 END AS HL, t.G, t.H
    FROM steps s JOIN totals t USING (class) CROSS JOIN (VALUES (false), (true)) m(missing_left)
    WHERE s.nx IS NOT NULL
),
scored AS (
    SELECT *, G - GL AS GR, H - HL AS HR,
        GL * GL / (HL + 1) + (G - GL) * (G - GL) / (H - HL + 1) - G * G / (H + 1) AS gain
    FROM cand
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY class ORDER BY gain DESC, threshold, missing_left) AS rn
    FROM scored WHERE HL >= 20 AND HR >= 20 AND gain > 0
)
SELECT class, threshold, missing_left, gain, -0.3 * GL / (HL + 1) AS left_value, -0.3 * GR / (HR + 1) AS right_value
FROM best WHERE rn = 1"""


def _activity_sql() -> str:
    shares = ",\n        ".join(_share_sql(sp) for sp in act.ALL_SHARES)
    cols = ", ".join(f"a.{c}" if c not in ("sessions_nb", "device_type_nb", "secs_min", "secs_max", "secs_med", "secs_range")
                     else f"s.{c}" for c in act.ACTIVITY_COLUMNS)
    return f"""WITH {KEPT},
    stats AS ({SESSION_STATS}),
    agg AS (SELECT user_id, {shares} FROM sessions WHERE user_id IS NOT NULL GROUP BY user_id)
    SELECT k.id, {cols}
    FROM kept k LEFT JOIN stats s ON s.user_id = k.id LEFT JOIN agg a ON a.user_id = k.id"""


ORACLE_SQL: dict[str, str] = {
    "user_activity_features": _activity_sql(),
    "event_count": "SELECT user_id, COUNT(*) AS sessions_nb FROM sessions WHERE user_id IS NOT NULL GROUP BY user_id",
    "distinct_devices": """SELECT user_id,
        CAST(COUNT(DISTINCT device_type) + MAX(CASE WHEN device_type IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS device_type_nb
        FROM sessions WHERE user_id IS NOT NULL GROUP BY user_id""",
    "secs_min_max_range": """SELECT user_id, MIN(secs_elapsed) AS secs_min, MAX(secs_elapsed) AS secs_max,
        MAX(secs_elapsed) - MIN(secs_elapsed) AS secs_range FROM sessions WHERE user_id IS NOT NULL GROUP BY user_id""",
    "secs_exact_median": """SELECT user_id, CAST(median(secs_elapsed) AS DOUBLE) AS secs_med
        FROM sessions WHERE user_id IS NOT NULL GROUP BY user_id""",
    "session_statistics": f"""WITH {KEPT}, stats AS ({SESSION_STATS})
        SELECT k.id, s.sessions_nb, s.device_type_nb, s.secs_min, s.secs_max, s.secs_med, s.secs_range
        FROM kept k LEFT JOIN stats s ON s.user_id = k.id""",
    "features_left_join": f"""WITH {KEPT}, stats AS ({SESSION_STATS})
        SELECT k.id, s.sessions_nb, s.device_type_nb FROM kept k LEFT JOIN stats s ON s.user_id = k.id""",
    "events_semi_join": f"""WITH {KEPT}
        SELECT user_id, action, action_type, action_detail, device_type, secs_elapsed
        FROM sessions WHERE user_id IN (SELECT id FROM kept)""",
    "session_key_check": f"""WITH {PARSED},
        users AS (SELECT id, bool_or(COALESCE(CAST(first_active AS DATE) >= DATE '{vocab.RECENCY_CUTOFF}', false)) AS kept
                  FROM parsed GROUP BY id),
        cats AS (
            SELECT CASE WHEN s.user_id IS NULL THEN 'null_key' WHEN u.id IS NULL THEN 'unknown_user'
                        WHEN NOT u.kept THEN 'dropped_user' ELSE 'kept_user' END AS category, s.user_id
            FROM sessions s LEFT JOIN users u ON u.id = s.user_id),
        names AS (SELECT * FROM (VALUES ('null_key'), ('unknown_user'), ('dropped_user'), ('kept_user')) v(category))
        SELECT n.category, CAST(COUNT(c.category) AS BIGINT) AS rows, CAST(COUNT(DISTINCT c.user_id) AS BIGINT) AS users
        FROM names n LEFT JOIN cats c USING (category) GROUP BY n.category""",
    "value_shares": _kept_shares(act.EQUALITY_SHARES),
    "set_shares": _kept_shares(act.SET_SHARES),
    "pattern_shares": _kept_shares(act.PATTERN_SHARES),
    "action_type_shares": _kept_shares(act.ACTION_TYPE_SHARES),
    "action_value_shares": _kept_shares(act.ACTION_VALUE_SHARES),
    "action_group_shares": _kept_shares(act.ACTION_GROUP_SHARES),
    "detail_shares": _kept_shares(act.DETAIL_SHARES),
    "device_shares": _kept_shares(act.DEVICE_SHARES),
    "table_counts": f"""WITH {KEPT}
        SELECT COUNT(*) AS kept_users, CAST(COUNT(*) * {vocab.RARE_SHARE} AS DOUBLE) AS rare_threshold,
            CAST(COUNT(DISTINCT country_destination) AS INTEGER) AS classes,
            COUNT(country_destination) AS labelled, CAST(count_if(country_destination IS NULL) AS BIGINT) AS unlabelled
        FROM kept""",
    "label_encode": f"WITH {KEPT}, {LABELS} SELECT label, label_index FROM labels",
    "recency_filter": f"WITH {KEPT} SELECT id, first_active_date FROM kept",
    "label_split": f"""WITH {STACKED} SELECT id, CASE WHEN country_destination IS NOT NULL THEN 'train' ELSE 'test' END AS split,
        country_destination FROM stacked""",
    "union_labelled": f"WITH {STACKED} SELECT id, source, country_destination FROM stacked",
    "drop_rename_columns": f"""WITH {STACKED} SELECT id, date_account_created, timestamp_first_active, gender, age,
        signup_method, signup_flow, language, affiliate_channel, affiliate_provider, first_affiliate_tracked,
        signup_app, first_device_type, first_browser, country_destination FROM stacked""",
    "feature_checkpoint_roundtrip": f"WITH {STACKED} SELECT * FROM stacked",
    "read_raw_users": f"WITH {STACKED} SELECT * FROM stacked",
    "read_raw_sessions": "SELECT * FROM sessions",
    "age_range_flags": f"""WITH {STACKED} SELECT id, age,
        {_null_flag(f"age < {vocab.AGE_FLAG_LOW} OR age > {vocab.AGE_FLAG_HIGH}")} AS age_wrong,
        {_null_flag(f"age = {vocab.AGE_SENTINEL}")} AS age_105,
        {_null_flag(f"age >= {vocab.AGE_BIRTH_YEAR_FLAG}")} AS age_2013 FROM stacked""",
    "age_repair": f"WITH {STACKED} SELECT id, age, {_age_adj()} AS age_adj FROM stacked",
    "gender_recode": f"""WITH {STACKED} SELECT id, gender,
        CASE WHEN gender = '-unknown-' THEN 'OTHER' ELSE gender END AS gender_adj FROM stacked""",
    "device_membership_flags": f"""WITH {STACKED} SELECT id,
        {_flag(f"signup_app IN {_in(vocab.MOBILE_APPS)}")} AS app_mobile,
        {_flag(f"first_device_type IN {_in(vocab.APPLE_DEVICES)}")} AS device_apple,
        {_flag(f"first_device_type IN {_in(vocab.IOS_DEVICES)}")} AS device_iapple,
        {_flag(f"first_device_type IN {_in(vocab.TABLET_DEVICES)}")} AS device_tablet FROM stacked""",
    "typical_signup_flags": f"WITH {STACKED} SELECT id, {_flow_typical()} AS flow_typical, {_app_typical()} AS app_typical FROM stacked",
    "device_pattern_flags": f"""WITH {STACKED} SELECT id,
        {_null_flag("strpos(first_device_type, 'Desktop') > 0")} AS device_desktop,
        {_null_flag("strpos(first_device_type, 'Android') > 0")} AS device_android,
        {_null_flag("strpos(first_device_type, 'Phone') > 0")} AS device_phone FROM stacked""",
    "browser_family_fold": f"WITH {STACKED} SELECT id, first_browser, {_fold_browser()} AS browser_adj FROM stacked",
    "atypical_browser_flag": f"""WITH {STACKED} SELECT id, {_fold_browser()} AS browser_adj,
        {_nontypical(_fold_browser())} AS browser_nontypical FROM stacked""",
    "signup_flow_category": f"WITH {STACKED} SELECT id, signup_flow, CAST(signup_flow AS VARCHAR) AS signup_flow_factor FROM stacked",
    "profile_flags": f"WITH {KEPT} SELECT id, {PROFILE_SELECT} FROM kept",
    "quarantine_bad_users": f"""WITH {PARSED}
        SELECT id, 'bad_account_date' AS reason, source, date_account_created AS raw_value FROM parsed WHERE account_date IS NULL
        UNION ALL
        SELECT id, 'bad_first_active', source, CAST(timestamp_first_active AS VARCHAR) FROM parsed WHERE first_active IS NULL""",
    "parse_account_date": f"WITH {PARSED} SELECT id, date_account_created, account_date FROM parsed",
    "parse_first_active": f"WITH {PARSED} SELECT id, timestamp_first_active, first_active FROM parsed",
    "first_active_parts": f"""WITH {PARSED} SELECT id, CAST(first_active AS DATE) AS first_active_date,
        CAST(hour(first_active) AS INTEGER) AS first_active_hour, CAST(minute(first_active) AS INTEGER) AS first_active_minute,
        CAST(second(first_active) AS INTEGER) AS first_active_second FROM parsed""",
    "weekday_category": f"""WITH {PARSED}, d AS (SELECT id, account_date, CAST(first_active AS DATE) AS fa FROM parsed)
        SELECT id, CAST(dayofweek(account_date) + 1 AS VARCHAR) AS account_wday,
            CAST(dayofweek(fa) + 1 AS VARCHAR) AS first_active_wday FROM d""",
    "weekend_flag": f"""WITH {PARSED}, d AS (SELECT id, account_date, CAST(first_active AS DATE) AS fa FROM parsed)
        SELECT id, {_weekend('account_date')} AS account_is_weekend, {_weekend('fa')} AS first_active_is_weekend FROM d""",
    "holiday_flag": f"""WITH {PARSED}, d AS (SELECT id, account_date, CAST(first_active AS DATE) AS fa FROM parsed)
        SELECT id, {_holiday('account_date')} AS account_is_holiday, {_holiday('fa')} AS first_active_is_holiday FROM d""",
    "day_of_month": f"""WITH {PARSED}, d AS (SELECT id, account_date, CAST(first_active AS DATE) AS fa FROM parsed)
        SELECT id, CAST(day(account_date) AS INTEGER) AS account_day, CAST(day(fa) AS INTEGER) AS first_active_day FROM d""",
    "season_flag": f"""WITH {PARSED}, d AS (SELECT id, account_date, CAST(first_active AS DATE) AS fa FROM parsed)
        SELECT id, {_season('account_date')} AS account_same_season, {_season('fa')} AS first_active_same_season FROM d""",
    "pairwise_date_diffs": f"""WITH {PARSED}, d AS (SELECT id, account_date, CAST(first_active AS DATE) AS fa FROM parsed)
        SELECT id, CAST(date_diff('day', fa, account_date) AS INTEGER) AS d_account_first,
            CAST(date_diff('day', account_date, fa) AS INTEGER) AS d_first_account FROM d""",
    "extra_calendar_parts": f"""WITH {PARSED}, d AS (SELECT id, account_date AS a, CAST(first_active AS DATE) AS f FROM parsed)
        SELECT id,
            CAST(year(a) AS INTEGER) AS acc_year, CAST(quarter(a) AS INTEGER) AS acc_quarter, CAST(month(a) AS INTEGER) AS acc_month,
            CAST((dayofyear(a) - 1) // 7 + 1 AS INTEGER) AS acc_week, CAST(dayofyear(a) AS INTEGER) AS acc_yday,
            CAST(a IS NULL AS INTEGER) AS acc_na,
            CAST(year(f) AS INTEGER) AS fa_year, CAST(quarter(f) AS INTEGER) AS fa_quarter, CAST(month(f) AS INTEGER) AS fa_month,
            CAST((dayofyear(f) - 1) // 7 + 1 AS INTEGER) AS fa_week, CAST(dayofyear(f) AS INTEGER) AS fa_yday,
            CAST(f IS NULL AS INTEGER) AS fa_na
        FROM d""",
    "calendar_features": f"WITH {KEPT} SELECT id, {CALENDAR_SELECT} FROM kept",
    "level_frequencies": f"WITH {KEPT}, {CATEGORICAL} SELECT column_name, level, users FROM freq",
    "rare_level_pooling": f"WITH {KEPT}, {CATEGORICAL} SELECT id, column_name, pooled AS value FROM pooled",
    "null_as_level": f"WITH {KEPT}, {CATEGORICAL} SELECT id, column_name, COALESCE(pooled, 'NA') AS value FROM pooled",
    "pooled_level_counts": f"""WITH {KEPT}, {CATEGORICAL}
        SELECT column_name, COALESCE(pooled, 'NA') AS level, COUNT(*) AS users FROM pooled GROUP BY ALL""",
    "one_hot_encode": f"""WITH {KEPT}, {CATEGORICAL},
        filled AS (SELECT id, column_name, COALESCE(pooled, 'NA') AS value FROM pooled),
        levels AS (SELECT DISTINCT column_name, value AS level FROM filled)
        SELECT f.id, f.column_name, l.level, CAST(f.value = l.level AS INTEGER) AS value
        FROM filled f JOIN levels l USING (column_name)""",
    "ranked_csv_export": f"WITH {STAND_IN} SELECT id, rank AS pos, country FROM stand_in",
    "boosting_stump_round": "WITH " + STUMP,
    "build_feature_tables": f"""WITH {KEPT}
        SELECT k.id, CASE WHEN k.country_destination IS NOT NULL THEN 'train' ELSE 'test' END AS split,
            k.country_destination, s.n AS sessions_nb
        FROM kept k LEFT JOIN (SELECT user_id, COUNT(*) AS n FROM sessions GROUP BY user_id) s ON s.user_id = k.id""",
    "signup_pair_booking_rates": f"""WITH {KEPT},
        lab AS (SELECT signup_app, first_device_type, country_destination AS label FROM kept WHERE country_destination IS NOT NULL),
        per AS (SELECT signup_app, first_device_type, label, COUNT(*) AS n FROM lab GROUP BY ALL),
        top AS (
            SELECT signup_app, first_device_type, label AS top_destination,
                row_number() OVER (PARTITION BY signup_app, first_device_type ORDER BY n DESC, label) AS r
            FROM per WHERE label <> 'NDF')
        SELECT p.signup_app, p.first_device_type, CAST(SUM(p.n) AS BIGINT) AS users,
            SUM(CASE WHEN p.label <> 'NDF' THEN p.n ELSE 0 END) / SUM(p.n) AS booked_share,
            MAX(t.top_destination) AS top_destination
        FROM per p LEFT JOIN top t ON t.signup_app IS NOT DISTINCT FROM p.signup_app
            AND t.first_device_type IS NOT DISTINCT FROM p.first_device_type AND t.r = 1
        GROUP BY p.signup_app, p.first_device_type""",
    "booking_delay_cohorts": f"""WITH {PARSED},
booked AS (
    SELECT strftime(p.account_date, '%Y-%m') AS signup_month, p.account_date,
        CASE WHEN regexp_full_match(p.date_first_booking, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
             THEN CAST(try_strptime(p.date_first_booking, '%Y-%m-%d') AS DATE) END AS booking
    FROM parsed p WHERE source = 'train_users' AND account_date IS NOT NULL
),
delays AS (SELECT DISTINCT signup_month, booking - account_date AS delay_days FROM booked WHERE booking IS NOT NULL)
SELECT signup_month, CAST(d.delay_days AS INTEGER) AS delay_days, count(*) AS users,
    count(*) FILTER (WHERE booking - account_date = d.delay_days) AS bookings,
    count(*) FILTER (WHERE booking - account_date <= d.delay_days) / count(*) AS booked_share
FROM delays d JOIN booked b USING (signup_month) GROUP BY signup_month, d.delay_days""",
    "action_outcome_report": f"""WITH {KEPT},
        lab AS (
            SELECT id, MAX(CAST(country_destination = 'NDF' AS INTEGER)) AS ndf
            FROM kept WHERE country_destination IS NOT NULL GROUP BY id),
        ev AS (SELECT s.*, l.ndf FROM sessions s JOIN lab l ON s.user_id = l.id),
        long AS (
            SELECT 'action' AS column_name, action AS value, user_id, ndf FROM ev
            UNION ALL SELECT 'action_type', action_type, user_id, ndf FROM ev
            UNION ALL SELECT 'action_detail', action_detail, user_id, ndf FROM ev
            UNION ALL SELECT 'device_type', device_type, user_id, ndf FROM ev),
        overall AS (SELECT AVG(ndf) AS share FROM (SELECT DISTINCT user_id, ndf FROM ev)),
        per AS (
            SELECT column_name, value, COUNT(*) AS events, COUNT(DISTINCT user_id) AS users,
                COUNT(DISTINCT CASE WHEN ndf = 1 THEN user_id END) AS ndf_users
            FROM long GROUP BY column_name, value)
        SELECT per.*, ndf_users / users AS ndf_share, ndf_users / users / NULLIF(share, 0) AS lift FROM per, overall""",
    "upsert_revealed_labels": f"""WITH {STACKED},
        truth AS (SELECT DISTINCT ON (id) id, country_destination FROM holdout_labels)
        SELECT s.id,
            CASE WHEN s.source = 'test_users' AND t.id IS NOT NULL THEN t.country_destination ELSE s.country_destination END
                AS country_destination,
            CASE WHEN s.source = 'test_users' AND t.id IS NOT NULL THEN 'holdout'
                 WHEN s.source = 'train_users' THEN 'train' END AS label_source
        FROM stacked s LEFT JOIN truth t ON t.id = s.id""",
}
