"""DuckDB SQL that states what the whole-job queries return."""

from clickfeatures.plans.cleaning_sql import CLEAN_VISITOR_LOGS_SQL
from clickfeatures.plans.feature_sql import USER_FEATURES_SQL

END_TO_END_FEATURES_SQL = USER_FEATURES_SQL

CLEAN_LOGS_CHECKPOINT_SQL = CLEAN_VISITOR_LOGS_SQL

# The CSV round trip returns every column as text: counts as plain digits.
WRITE_FEATURES_CSV_SQL = (
    "SELECT UserID, CAST(No_of_days_Visited_7_Days AS VARCHAR) AS No_of_days_Visited_7_Days, "
    "CAST(No_Of_Products_Viewed_15_Days AS VARCHAR) AS No_Of_Products_Viewed_15_Days, "
    "CAST(User_Vintage AS VARCHAR) AS User_Vintage, Most_Viewed_product_15_Days, Most_Active_OS, "
    "Recently_Viewed_Product, CAST(Pageloads_last_7_days AS VARCHAR) AS Pageloads_last_7_days, "
    "CAST(Clicks_last_7_days AS VARCHAR) AS Clicks_last_7_days FROM (" + USER_FEATURES_SQL + ")"
)

# The late delivery appended to the log as a multiset union.
LATE_LOG_REFRESH_SQL = (
    "WITH visitor_logs AS (SELECT * FROM visitor_logs UNION ALL SELECT * FROM late_visitor_logs) "
    + USER_FEATURES_SQL.replace("WITH clean AS (", ", clean AS (", 1)
)
