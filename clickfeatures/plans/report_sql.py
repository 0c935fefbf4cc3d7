"""DuckDB SQL that states what the report queries return (default range)."""

from clickfeatures.plans.cleaning_sql import D15, D7, SIGNUP_DAY_EXPR, with_clean
from clickfeatures.plans.feature_sql import USER_FEATURES_SQL

_DAY = "CAST(visit_ts AS DATE)"
_VIEW = "activity_filled = 'pageload' AND product_filled IS NOT NULL"

DAILY_ACTIVE_USERS_SQL = with_clean(
    "SELECT " + _DAY + " AS day, count(DISTINCT UserID) AS users, "
    "count(DISTINCT CASE WHEN UserID IN (SELECT UserID FROM user_table) THEN UserID END) AS registered, "
    "count(*) AS events FROM clean GROUP BY 1"
)

DAILY_PRODUCT_VIEWS_SQL = with_clean(
    "SELECT " + _DAY + " AS day, product_filled, count(*) AS views, count(DISTINCT UserID) AS viewers "
    "FROM clean WHERE " + _VIEW + " GROUP BY 1, 2"
)

TOP_PRODUCTS_BY_VIEWS_SQL = with_clean(
    "SELECT CAST(row_number() OVER (ORDER BY views DESC, product_filled ASC) AS INTEGER) AS rank, "
    "product_filled, views, viewers FROM (SELECT product_filled, count(*) AS views, "
    "count(DISTINCT UserID) AS viewers FROM clean WHERE " + _VIEW + " GROUP BY 1) "
    "ORDER BY views DESC, product_filled ASC LIMIT 100"
)

OS_SHARE_SQL = with_clean(
    "SELECT OS AS os, count(*) AS events, count(DISTINCT UserID) AS users, "
    "count(*) / (SELECT count(*) FROM clean) AS share FROM clean GROUP BY OS"
)

USER_DAILY_ACTIVITY_SQL = with_clean(
    "SELECT UserID, " + _DAY + " AS day, count(*) FILTER (WHERE activity_filled = 'pageload') AS pageloads, "
    "count(*) FILTER (WHERE activity_filled = 'click') AS clicks, count(*) AS events, "
    "count(DISTINCT product_filled) AS products FROM clean WHERE UserID IS NOT NULL GROUP BY 1, 2"
)

HOURLY_ACTIVITY_COUNTS_SQL = with_clean(
    "SELECT date_trunc('hour', visit_ts) AS hour, count(*) FILTER (WHERE activity_filled = 'pageload') AS pageloads, "
    "count(*) FILTER (WHERE activity_filled = 'click') AS clicks, "
    "count(*) FILTER (WHERE activity_filled IS NULL OR activity_filled NOT IN ('pageload', 'click')) AS other, "
    "count(DISTINCT UserID) AS users FROM clean GROUP BY 1"
)

COUNTRY_DAILY_ACTIVITY_SQL = with_clean(
    "SELECT Country, " + _DAY + " AS day, count(*) AS events, count(DISTINCT UserID) AS users, "
    "count(*) FILTER (WHERE activity_filled = 'pageload') AS pageloads FROM clean GROUP BY 1, 2"
)

PRODUCT_VIEWERS_15D_SQL = with_clean(
    "SELECT product_filled, count(DISTINCT UserID) AS viewers, count(*) AS views FROM clean "
    "WHERE " + _VIEW + " AND visit_ts >= " + D15 + " AND UserID IN (SELECT UserID FROM user_table) GROUP BY 1"
)

_DAYS7 = "count(DISTINCT CAST(visit_ts AS DATE)) FILTER (WHERE visit_ts >= " + D7 + ")"

SIGNUP_COHORT_ACTIVITY_SQL = with_clean(
    "SELECT CAST(date_trunc('month', " + SIGNUP_DAY_EXPR.replace("SignupDate", "u.SignupDate") + ") AS DATE) AS month, "
    "count(*) AS users, count(*) FILTER (WHERE coalesce(a.d, 0) > 0) AS active, "
    "CAST(coalesce(sum(coalesce(a.d, 0)), 0) AS BIGINT) AS active_days FROM user_table u LEFT JOIN "
    "(SELECT UserID, " + _DAYS7 + " AS d FROM clean WHERE UserID IS NOT NULL GROUP BY 1) a "
    "ON u.UserID = a.UserID GROUP BY 1"
)

SEGMENT_FEATURE_SUMMARY_SQL = (
    "WITH f AS (" + USER_FEATURES_SQL.replace(
        "SELECT u.UserID, CAST(coalesce(a.d7", "SELECT u.UserID, u.UserSegment, CAST(coalesce(a.d7", 1
    ) + ") SELECT UserSegment AS segment, count(*) AS users, "
    "count(*) FILTER (WHERE No_of_days_Visited_7_Days > 0) AS active, "
    "avg(No_of_days_Visited_7_Days) AS avg_days_7d, avg(No_Of_Products_Viewed_15_Days) AS avg_products_15d, "
    "avg(Pageloads_last_7_days) AS avg_pageloads_7d, avg(Clicks_last_7_days) AS avg_clicks_7d, "
    "avg(User_Vintage) AS avg_vintage FROM f GROUP BY 1"
)

SHARED_CLIENTS_SQL = with_clean(
    "SELECT webClientID, count(DISTINCT UserID) AS users, count(*) AS events, "
    "count(*) FILTER (WHERE UserID IS NULL) AS anonymous FROM clean WHERE webClientID IS NOT NULL "
    "GROUP BY 1 HAVING count(DISTINCT UserID) >= 2"
)

USER_LAST_SEEN_SQL = with_clean(
    "SELECT u.UserID, s.f AS first_ts, s.l AS last_ts, CAST(coalesce(s.n, 0) AS BIGINT) AS events "
    "FROM (SELECT DISTINCT UserID FROM user_table) u LEFT JOIN (SELECT UserID, min(visit_ts) AS f, "
    "max(visit_ts) AS l, count(*) AS n FROM clean GROUP BY 1) s ON u.UserID = s.UserID"
)

UNREGISTERED_USER_EVENTS_SQL = with_clean(
    "SELECT UserID, count(*) AS events, min(visit_ts) AS first_ts, max(visit_ts) AS last_ts FROM clean "
    "WHERE UserID IS NOT NULL AND UserID NOT IN (SELECT UserID FROM user_table) GROUP BY 1"
)

USERS_WITHOUT_EVENTS_SQL = with_clean(
    "SELECT UserID, min(" + SIGNUP_DAY_EXPR + ") AS signup_day FROM user_table "
    "WHERE UserID NOT IN (SELECT UserID FROM clean WHERE UserID IS NOT NULL) GROUP BY 1"
)
