"""DuckDB SQL that states what the streaming queries return once drained."""

from clickfeatures.plans.cleaning_sql import END, NORMALIZED_LOG_SQL, START, fold

_IN_RANGE = (
    "SELECT webClientID, VisitDateTime, " + fold("ProductID") + " AS ProductID, UserID, " + fold("Activity")
    + " AS Activity, Browser, " + fold("OS") + " AS OS, City, Country, visit_ts FROM (" + NORMALIZED_LOG_SQL
    + ") WHERE visit_ts >= " + START + " AND visit_ts < " + END
)

STREAMING_CLEAN_ROWS_SQL = _IN_RANGE

STREAMING_ACTIVITY_COUNTS_SQL = (
    "SELECT UserID, CAST(visit_ts AS DATE) AS day, count(*) FILTER (WHERE Activity = 'pageload') AS pageloads, "
    "count(*) FILTER (WHERE Activity = 'click') AS clicks, count(*) AS events FROM (" + _IN_RANGE + ") "
    "WHERE UserID IS NOT NULL GROUP BY 1, 2"
)

STREAMING_DAILY_UNIQUE_USERS_SQL = (
    "SELECT CAST(visit_ts AS DATE) AS day, count(DISTINCT UserID) AS users, count(*) AS events FROM ("
    + _IN_RANGE + ") GROUP BY 1"
)
