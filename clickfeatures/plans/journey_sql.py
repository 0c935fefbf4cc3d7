"""DuckDB SQL that states what the journey queries return."""

from clickfeatures.plans.cleaning_sql import with_clean
from clickfeatures.plans.feature_sql import USER_FEATURES_SQL
from clickfeatures.plans.job_sql import LATE_LOG_REFRESH_SQL

CLIENT_SESSIONS_SQL = with_clean(
    "SELECT webClientID, min(visit_ts), max(visit_ts), count(*), count(*) FILTER (WHERE activity_filled = 'pageload'), "
    "count(*) FILTER (WHERE activity_filled = 'click') FROM (SELECT *, sum(CASE WHEN visit_ts - before < INTERVAL 30 MINUTE THEN 0 ELSE 1 END) "
    "OVER (PARTITION BY webClientID ORDER BY visit_ts) AS n FROM (SELECT *, lag(visit_ts) OVER "
    "(PARTITION BY webClientID ORDER BY visit_ts) AS before FROM clean WHERE webClientID IS NOT NULL)) GROUP BY webClientID, n"
)

CREDIT_ANONYMOUS_SQL = with_clean(
    "SELECT a.webClientID, a.visit_ts, a.activity_filled, a.product_filled, s.UserID, s.visit_ts FROM "
    "(SELECT * FROM clean WHERE UserID IS NULL) a ASOF LEFT JOIN (SELECT webClientID, visit_ts, min(UserID) AS UserID FROM clean "
    "WHERE UserID IS NOT NULL AND webClientID IS NOT NULL GROUP BY ALL) s ON a.webClientID = s.webClientID AND a.visit_ts >= s.visit_ts"
)

_KNOWN = "(SELECT * FROM clean WHERE UserID IS NOT NULL AND product_filled IS NOT NULL)"
VIEW_TO_CLICK_SQL = with_clean(
    ", v AS (SELECT UserID, product_filled, min(visit_ts) AS t FROM " + _KNOWN + " WHERE activity_filled = 'pageload' GROUP BY ALL), "
    "c AS (SELECT v.UserID, v.product_filled, min(k.visit_ts) AS u FROM v JOIN " + _KNOWN + " k ON k.UserID = v.UserID AND "
    "k.product_filled = v.product_filled AND k.activity_filled = 'click' AND k.visit_ts > v.t GROUP BY ALL) "
    "SELECT v.product_filled, count(*), count(u), sum(epoch_us(u) - epoch_us(t)) / count(u) / 1000000 FROM v "
    "LEFT JOIN c ON c.UserID = v.UserID AND c.product_filled = v.product_filled GROUP BY v.product_filled"
)

ALSO_VIEWED_SQL = with_clean(
    ", v AS (SELECT DISTINCT UserID, product_filled AS p FROM " + _KNOWN + " WHERE activity_filled = 'pageload') "
    "SELECT p, n, q, c FROM (SELECT a.p, b.p AS q, count(*) AS c, row_number() OVER (PARTITION BY a.p ORDER BY count(*) DESC, b.p) AS n "
    "FROM v a JOIN v b ON a.UserID = b.UserID AND a.p != b.p GROUP BY a.p, b.p) WHERE n <= 10"
)

_CHANGED = [
    "No_of_days_Visited_7_Days", "No_Of_Products_Viewed_15_Days", "Most_Viewed_product_15_Days", "Most_Active_OS",
    "Recently_Viewed_Product", "Pageloads_last_7_days", "Clicks_last_7_days",
]
FEATURE_CHANGES_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT a.UserID, '{c}', CAST(a.{c} AS VARCHAR), CAST(b.{c} AS VARCHAR) FROM ({USER_FEATURES_SQL}) a "
    f"JOIN ({LATE_LOG_REFRESH_SQL}) b ON a.UserID = b.UserID WHERE a.{c} IS DISTINCT FROM b.{c}"
    for c in _CHANGED
)
