"""DuckDB SQL that states what the per-user feature queries return.

Each text reads the cleaned log through ``with_clean`` and the views
``user_table`` and ``visitor_logs``; default reporting range.
"""

from clickfeatures.plans.cleaning_sql import D7, D15, SIGNUP_DAY_EXPR, with_clean

_DISTINCT_USERS = "(SELECT DISTINCT UserID FROM user_table) u"
_VIEW = "activity_filled = 'pageload' AND product_filled IS NOT NULL"


def _per_user(expr: str, where: str = "TRUE") -> str:
    return "SELECT UserID, " + expr + " AS v FROM clean WHERE UserID IS NOT NULL AND " + where + " GROUP BY UserID"


def _top(order: str, where: str) -> str:
    return (
        "SELECT UserID, product_filled AS v FROM (SELECT UserID, product_filled, row_number() OVER "
        "(PARTITION BY UserID ORDER BY " + order + ") AS rn FROM clean WHERE UserID IS NOT NULL AND "
        + where + " GROUP BY UserID, product_filled) WHERE rn = 1"
    )


def _latest_view() -> str:
    return (
        "SELECT UserID, product_filled AS v FROM (SELECT UserID, product_filled, row_number() OVER "
        "(PARTITION BY UserID ORDER BY visit_ts DESC, product_filled ASC) AS rn FROM clean "
        "WHERE UserID IS NOT NULL AND " + _VIEW + ") WHERE rn = 1"
    )


def _os_mode() -> str:
    return (
        "SELECT UserID, OS AS v FROM (SELECT UserID, OS, row_number() OVER (PARTITION BY UserID "
        "ORDER BY count(*) DESC, OS ASC NULLS LAST) AS rn FROM clean WHERE UserID IS NOT NULL "
        "GROUP BY UserID, OS) WHERE rn = 1"
    )


DAYS_7D = "count(DISTINCT CAST(visit_ts AS DATE)) FILTER (WHERE visit_ts >= " + D7 + ")"
PRODUCTS_15D = "count(DISTINCT product_filled) FILTER (WHERE visit_ts >= " + D15 + ")"
PAGELOADS_7D = "count(*) FILTER (WHERE visit_ts >= " + D7 + " AND activity_filled = 'pageload')"
CLICKS_7D = "count(*) FILTER (WHERE visit_ts >= " + D7 + " AND activity_filled = 'click')"
MOST_VIEWED = _top("count(*) DESC, max(visit_ts) DESC, product_filled ASC", _VIEW + " AND visit_ts >= " + D15)


def _single(name: str, sub: str, default: str) -> str:
    return with_clean(
        "SELECT u.UserID, " + default.replace("{v}", "f.v") + " AS " + name + " FROM " + _DISTINCT_USERS
        + " LEFT JOIN (" + sub + ") f ON u.UserID = f.UserID"
    )


ACTIVE_DAYS_7D_SQL = _single("No_of_days_Visited_7_Days", _per_user(DAYS_7D), "CAST(coalesce({v}, 0) AS BIGINT)")
DISTINCT_PRODUCTS_15D_SQL = _single(
    "No_Of_Products_Viewed_15_Days", _per_user(PRODUCTS_15D), "CAST(coalesce({v}, 0) AS BIGINT)"
)
PAGELOADS_7D_SQL = _single("Pageloads_last_7_days", _per_user(PAGELOADS_7D), "CAST(coalesce({v}, 0) AS BIGINT)")
CLICKS_7D_SQL = _single("Clicks_last_7_days", _per_user(CLICKS_7D), "CAST(coalesce({v}, 0) AS BIGINT)")
MOST_VIEWED_PRODUCT_15D_SQL = _single("Most_Viewed_product_15_Days", MOST_VIEWED, "coalesce({v}, 'Product101')")
MOST_ACTIVE_OS_SQL = _single("Most_Active_OS", _os_mode(), "{v}")
RECENTLY_VIEWED_PRODUCT_SQL = _single("Recently_Viewed_Product", _latest_view(), "coalesce({v}, 'Product101')")

USER_VINTAGE_SQL = (
    "SELECT UserID, CAST(date_diff('day', " + SIGNUP_DAY_EXPR + ", DATE '2018-05-28') AS INTEGER) AS User_Vintage "
    "FROM user_table"
)

USER_PRODUCT_VIEWS_15D_SQL = with_clean(
    "SELECT UserID, product_filled, count(*) AS views, max(visit_ts) AS last_view FROM clean "
    "WHERE UserID IS NOT NULL AND " + _VIEW + " AND visit_ts >= " + D15 + " GROUP BY UserID, product_filled"
)

ATTACH_EVENTS_SQL = with_clean(
    "SELECT u.UserID, u.SignupDate, c.webClientID, c.visit_ts, c.activity_filled, c.product_filled, c.OS "
    "FROM user_table u LEFT JOIN clean c ON u.UserID = c.UserID"
)

USER_FEATURES_SQL = with_clean(
    "SELECT u.UserID, CAST(coalesce(a.d7, 0) AS BIGINT) AS No_of_days_Visited_7_Days, "
    "CAST(coalesce(a.p15, 0) AS BIGINT) AS No_Of_Products_Viewed_15_Days, "
    "CAST(date_diff('day', " + SIGNUP_DAY_EXPR.replace("SignupDate", "u.SignupDate") + ", DATE '2018-05-28') AS INTEGER) AS User_Vintage, "
    "coalesce(mv.v, 'Product101') AS Most_Viewed_product_15_Days, os.v AS Most_Active_OS, "
    "coalesce(rv.v, 'Product101') AS Recently_Viewed_Product, "
    "CAST(coalesce(a.pl7, 0) AS BIGINT) AS Pageloads_last_7_days, CAST(coalesce(a.cl7, 0) AS BIGINT) AS Clicks_last_7_days "
    "FROM user_table u LEFT JOIN (SELECT UserID, " + DAYS_7D + " AS d7, " + PRODUCTS_15D + " AS p15, "
    + PAGELOADS_7D + " AS pl7, " + CLICKS_7D + " AS cl7 FROM clean WHERE UserID IS NOT NULL GROUP BY UserID) a "
    "ON u.UserID = a.UserID LEFT JOIN (" + MOST_VIEWED + ") mv ON u.UserID = mv.UserID "
    "LEFT JOIN (" + _os_mode() + ") os ON u.UserID = os.UserID "
    "LEFT JOIN (" + _latest_view() + ") rv ON u.UserID = rv.UserID"
)
