"""DuckDB SQL that states what the cleaning queries return.

These texts are written independently of the Spark code and run in DuckDB
over the same tables (registered as views under their table names); the
tests compare both engines' results.  They use the default reporting range
2018-05-07 (incl.) to 2018-05-28 (excl.).  DuckDB's ``lower`` uses the
simple case mapping, so the full-Unicode mapping of a dotted capital I is
spelled out in ``FOLD``.
"""

# Lower-case under the full Unicode mapping (dotted capital I -> i + U+0307).
FOLD = "lower(replace({x}, chr(304), 'i' || chr(775)))"


def fold(x: str) -> str:
    """The full-Unicode lower-casing of SQL expression ``x``."""
    return FOLD.replace("{x}", x)


ISO_RE = r"^ *(\d{4}-\d{2}-\d{2})(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)? *$"

# Event time text -> UTC timestamp, as in the cleaning job.
VISIT_TS_EXPR = (
    "CASE WHEN regexp_full_match(VisitDateTime, '[0-9]+') THEN "
    "make_timestamp(try_cast(VisitDateTime AS BIGINT) // 1000 + "
    "CASE WHEN try_cast(VisitDateTime AS BIGINT) % 1000 >= 500 THEN 1 ELSE 0 END) "
    "WHEN regexp_matches(VisitDateTime, '" + ISO_RE + "') THEN timezone('UTC', try_cast("
    "CASE WHEN NOT regexp_matches(trim(VisitDateTime), '\\d{4}-\\d{2}-\\d{2}[ T]') "
    "THEN trim(VisitDateTime) || 'T00:00:00Z' "
    "WHEN NOT regexp_matches(trim(VisitDateTime), '(?:Z|[+-]\\d{2}(?::?\\d{2})?)$') "
    "THEN trim(VisitDateTime) || 'Z' ELSE trim(VisitDateTime) END AS TIMESTAMPTZ)) END"
)

SIGNUP_DAY_EXPR = (
    "CASE WHEN regexp_matches(SignupDate, '" + ISO_RE + "') "
    "THEN try_cast(regexp_extract(SignupDate, '" + ISO_RE + "', 1) AS DATE) END"
)

START = "TIMESTAMP '2018-05-07 00:00:00'"
END = "TIMESTAMP '2018-05-28 00:00:00'"
D7 = "TIMESTAMP '2018-05-21 00:00:00'"
D15 = "TIMESTAMP '2018-05-13 00:00:00'"

RAW = "webClientID, VisitDateTime, ProductID, UserID, Activity, Browser, OS, City, Country"

NORMALIZED_LOG_SQL = "SELECT " + RAW + ", " + VISIT_TS_EXPR + " AS visit_ts FROM visitor_logs"

TIME_BY_CLIENT_PRODUCT_SQL = (
    "SELECT " + RAW + ", coalesce(visit_ts, min(visit_ts) OVER (PARTITION BY webClientID, "
    + fold("ProductID") + ")) AS visit_ts FROM (" + NORMALIZED_LOG_SQL + ")"
)

TIME_BY_USER_SQL = (
    "SELECT " + RAW + ", coalesce(visit_ts, min(visit_ts) OVER (PARTITION BY UserID)) AS visit_ts "
    "FROM (" + TIME_BY_CLIENT_PRODUCT_SQL + ")"
)

_KEPT = (
    "SELECT webClientID, VisitDateTime, " + fold("ProductID") + " AS ProductID, UserID, Activity, "
    "Browser, OS, City, Country, visit_ts FROM (" + TIME_BY_USER_SQL + ") "
    "WHERE visit_ts >= " + START + " AND visit_ts < " + END
)

_CLIENT_ORDER = (
    "PARTITION BY webClientID ORDER BY visit_ts ASC NULLS LAST, UserID ASC NULLS LAST, "
    "ProductID ASC NULLS LAST, Activity ASC NULLS LAST, OS ASC NULLS LAST, "
    "VisitDateTime ASC NULLS LAST, Browser ASC NULLS LAST, City ASC NULLS LAST, Country ASC NULLS LAST"
)

_LAGGED = (
    "SELECT " + RAW + ", visit_ts, "
    "coalesce(Activity, lag(Activity) OVER (" + _CLIENT_ORDER + ")) AS act_prev, "
    "coalesce(ProductID, lag(ProductID) OVER (" + _CLIENT_ORDER + ")) AS prod_prev FROM (" + _KEPT + ")"
)

FILL_ACTIVITY_PREVIOUS_SQL = (
    "SELECT " + RAW + ", visit_ts, act_prev AS activity_filled, ProductID AS product_filled FROM (" + _LAGGED + ")"
)

FILL_PRODUCT_PREVIOUS_SQL = (
    "SELECT " + RAW + ", visit_ts, Activity AS activity_filled, prod_prev AS product_filled FROM (" + _LAGGED + ")"
)


def _mode_of(column: str, source: str) -> str:
    """Per UserID, the most frequent non-NULL ``column`` (ties: smallest)."""
    return (
        "SELECT UserID, v AS m FROM (SELECT UserID, " + column + " AS v, row_number() OVER "
        "(PARTITION BY UserID ORDER BY count(*) DESC, " + column + " ASC) AS rn FROM (" + source + ") "
        "WHERE UserID IS NOT NULL AND " + column + " IS NOT NULL GROUP BY UserID, " + column + ") WHERE rn = 1"
    )


_LOWERED = (
    "SELECT webClientID, VisitDateTime, ProductID, UserID, Activity, Browser, " + fold("OS") + " AS OS, "
    "City, Country, visit_ts, " + fold("act_prev") + " AS activity_filled, prod_prev AS product_filled "
    "FROM (" + _LAGGED + ")"
)

CLEAN_VISITOR_LOGS_SQL = (
    "SELECT l.webClientID, l.VisitDateTime, l.ProductID, l.UserID, l.Activity, l.Browser, l.OS, l.City, "
    "l.Country, l.visit_ts, coalesce(l.activity_filled, am.m) AS activity_filled, "
    "coalesce(l.product_filled, pm.m) AS product_filled FROM (" + _LOWERED + ") l "
    "LEFT JOIN (" + _mode_of("activity_filled", _LOWERED) + ") am ON l.UserID = am.UserID "
    "LEFT JOIN (" + _mode_of("product_filled", _LOWERED) + ") pm ON l.UserID = pm.UserID"
)

_ACT_SIDE = (
    "SELECT webClientID, VisitDateTime, ProductID, UserID, Activity, Browser, " + fold("OS") + " AS OS, "
    "City, Country, visit_ts, " + fold("activity_filled") + " AS activity_filled, product_filled "
    "FROM (" + FILL_ACTIVITY_PREVIOUS_SQL + ")"
)
FILL_ACTIVITY_MODE_SQL = (
    "SELECT l.webClientID, l.VisitDateTime, l.ProductID, l.UserID, l.Activity, l.Browser, l.OS, l.City, "
    "l.Country, l.visit_ts, coalesce(l.activity_filled, am.m) AS activity_filled, l.product_filled "
    "FROM (" + _ACT_SIDE + ") l LEFT JOIN (" + _mode_of("activity_filled", _ACT_SIDE) + ") am "
    "ON l.UserID = am.UserID"
)

_PROD_SIDE = (
    "SELECT webClientID, VisitDateTime, ProductID, UserID, Activity, Browser, " + fold("OS") + " AS OS, "
    "City, Country, visit_ts, activity_filled, product_filled FROM (" + FILL_PRODUCT_PREVIOUS_SQL + ")"
)
FILL_PRODUCT_MODE_SQL = (
    "SELECT l.webClientID, l.VisitDateTime, l.ProductID, l.UserID, l.Activity, l.Browser, l.OS, l.City, "
    "l.Country, l.visit_ts, l.activity_filled, coalesce(l.product_filled, pm.m) AS product_filled "
    "FROM (" + _PROD_SIDE + ") l LEFT JOIN (" + _mode_of("product_filled", _PROD_SIDE) + ") pm "
    "ON l.UserID = pm.UserID"
)

FOLD_CASE_SQL = (
    "SELECT webClientID, VisitDateTime, " + fold("ProductID") + " AS ProductID, UserID, "
    + fold("Activity") + " AS Activity, Browser, " + fold("OS") + " AS OS, City, Country FROM visitor_logs"
)

PARSE_SIGNUP_DATE_SQL = "SELECT UserID, SignupDate, " + SIGNUP_DAY_EXPR + " AS signup_day FROM user_table"

FILTER_DATE_RANGE_SQL = (
    "SELECT * FROM (" + NORMALIZED_LOG_SQL + ") WHERE visit_ts >= " + START + " AND visit_ts < " + END
)


def with_clean(select: str) -> str:
    """Wrap a query over ``clean`` (the cleaned log) and ``users``."""
    return "WITH clean AS (" + CLEAN_VISITOR_LOGS_SQL + ") " + select
