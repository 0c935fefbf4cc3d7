"""DuckDB SQL that states what the data-quality queries return."""

from clickfeatures.plans.cleaning_sql import (
    END,
    FILL_ACTIVITY_PREVIOUS_SQL,
    FILL_PRODUCT_PREVIOUS_SQL,
    ISO_RE,
    NORMALIZED_LOG_SQL,
    RAW,
    START,
    TIME_BY_CLIENT_PRODUCT_SQL,
    TIME_BY_USER_SQL,
    with_clean,
)

DUPLICATE_LOG_ROWS_SQL = (
    "SELECT " + RAW + ", count(*) AS copies FROM visitor_logs GROUP BY ALL HAVING count(*) >= 2"
)

DUPLICATE_USER_ROWS_SQL = (
    "SELECT UserID, count(*) AS listings, count(DISTINCT (SignupDate, UserSegment)) AS variants "
    "FROM user_table GROUP BY UserID HAVING count(*) >= 2"
)

QUARANTINE_BAD_TIMESTAMPS_SQL = (
    "SELECT " + RAW + " FROM (" + NORMALIZED_LOG_SQL + ") WHERE VisitDateTime IS NOT NULL AND visit_ts IS NULL"
)

TIMESTAMP_FORMAT_PROFILE_SQL = (
    "SELECT CASE WHEN VisitDateTime IS NULL THEN 'null' "
    "WHEN regexp_full_match(VisitDateTime, '[0-9]+') THEN 'digits' "
    "WHEN regexp_matches(VisitDateTime, '" + ISO_RE + "') AND visit_ts IS NOT NULL THEN 'text' "
    "ELSE 'invalid' END AS format, count(*) AS rows, "
    "count(*) FILTER (WHERE visit_ts >= " + START + " AND visit_ts < " + END + ") AS in_range "
    "FROM (" + NORMALIZED_LOG_SQL + ") GROUP BY 1"
)

TOP_CLIENTS_BY_EVENTS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, webClientID ASC) AS INTEGER) AS rank, webClientID, "
    "count(*) AS rows, count(*) FILTER (WHERE UserID IS NULL) AS anonymous FROM visitor_logs "
    "WHERE webClientID IS NOT NULL GROUP BY webClientID ORDER BY rank LIMIT 20"
)

LATE_DELIVERY_OVERLAP_SQL = (
    "WITH late AS (SELECT " + RAW + ", " + NORMALIZED_LOG_SQL.split("SELECT " + RAW + ", ", 1)[1].split(
        " AS visit_ts FROM visitor_logs"
    )[0] + " AS visit_ts FROM late_visitor_logs), "
    "stored AS (SELECT DISTINCT " + RAW + " FROM visitor_logs), "
    "marked AS (SELECT l.*, EXISTS (SELECT 1 FROM stored s WHERE "
    + " AND ".join(f"l.{c} IS NOT DISTINCT FROM s.{c}" for c in RAW.split(", "))
    + ") AS resent FROM late l) "
    "SELECT count(*) AS late_rows, count(*) FILTER (WHERE resent) AS resent, "
    "count(*) FILTER (WHERE NOT resent) AS fresh, count(*) FILTER (WHERE NOT resent AND visit_ts >= "
    + START + " AND visit_ts < " + END + ") AS fresh_in_range FROM marked"
)

VALIDATE_RUN_PARAMS_SQL = (
    "SELECT run_id, CASE WHEN regexp_full_match(start_date, '\\d{4}-\\d{2}-\\d{2}') THEN try_cast(start_date AS DATE) END "
    "AS start_day, CASE WHEN regexp_full_match(end_date, '\\d{4}-\\d{2}-\\d{2}') THEN try_cast(end_date AS DATE) END "
    "AS end_day FROM run_params"
)
VALIDATE_RUN_PARAMS_SQL = (
    "SELECT run_id, start_day, end_day, coalesce(start_day IS NOT NULL AND end_day IS NOT NULL "
    "AND start_day <= end_day, false) AS valid FROM (" + VALIDATE_RUN_PARAMS_SQL + ")"
)

# What each cleaning step did: differences between the steps' numbers of values.
IMPUTATION_AUDIT_SQL = with_clean(
    "SELECT unnest(['rows_in', 'time_client_product', 'time_user', 'time_missing', 'out_of_range', 'rows_kept', "
    "'activity_previous', 'product_previous', 'activity_mode', 'product_mode', 'activity_missing', 'product_missing']) AS step, "
    "unnest([raw.n, by_client.t - raw.t, by_user.t - by_client.t, raw.n - by_user.t, by_user.t - done.n, done.n, "
    "act.filled - act.given, prod.filled - prod.given, done.a - act.filled, done.p - prod.filled, done.n - done.a, done.n - done.p]) AS count "
    "FROM (SELECT count(*) AS n, count(visit_ts) AS t FROM (" + NORMALIZED_LOG_SQL + ")) raw, "
    "(SELECT count(visit_ts) AS t FROM (" + TIME_BY_CLIENT_PRODUCT_SQL + ")) by_client, "
    "(SELECT count(visit_ts) AS t FROM (" + TIME_BY_USER_SQL + ")) by_user, "
    "(SELECT count(activity_filled) AS filled, count(Activity) AS given FROM (" + FILL_ACTIVITY_PREVIOUS_SQL + ")) act, "
    "(SELECT count(product_filled) AS filled, count(ProductID) AS given FROM (" + FILL_PRODUCT_PREVIOUS_SQL + ")) prod, "
    "(SELECT count(*) AS n, count(activity_filled) AS a, count(product_filled) AS p FROM clean) done"
)
