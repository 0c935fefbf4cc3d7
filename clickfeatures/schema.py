"""Column names shared by the whole package."""

# Raw visitor-log columns, in export order.
CLIENT = "webClientID"
VISIT_TEXT = "VisitDateTime"
PRODUCT = "ProductID"
USER = "UserID"
ACTIVITY = "Activity"
BROWSER = "Browser"
OS = "OS"
CITY = "City"
COUNTRY = "Country"
LOG_COLUMNS = [CLIENT, VISIT_TEXT, PRODUCT, USER, ACTIVITY, BROWSER, OS, CITY, COUNTRY]

# User-table columns.
SIGNUP = "SignupDate"
SEGMENT = "UserSegment"
USER_COLUMNS = [USER, SIGNUP, SEGMENT]

# Columns added by cleaning.
VISIT_TS = "visit_ts"
ACTIVITY_FILLED = "activity_filled"
PRODUCT_FILLED = "product_filled"
CLEAN_COLUMNS = LOG_COLUMNS + [VISIT_TS, ACTIVITY_FILLED, PRODUCT_FILLED]

# Multiplicity of a row in the weighted form of the cleaned log: one stored
# row stands for ``copies`` identical log rows.
COPIES = "copies"

# Feature table, in output order.
DAYS_7D = "No_of_days_Visited_7_Days"
PRODUCTS_15D = "No_Of_Products_Viewed_15_Days"
VINTAGE = "User_Vintage"
MOST_VIEWED_15D = "Most_Viewed_product_15_Days"
MOST_ACTIVE_OS = "Most_Active_OS"
RECENT_PRODUCT = "Recently_Viewed_Product"
PAGELOADS_7D = "Pageloads_last_7_days"
CLICKS_7D = "Clicks_last_7_days"
FEATURE_COLUMNS = [
    DAYS_7D,
    PRODUCTS_15D,
    VINTAGE,
    MOST_VIEWED_15D,
    MOST_ACTIVE_OS,
    RECENT_PRODUCT,
    PAGELOADS_7D,
    CLICKS_7D,
]
FEATURE_TABLE_COLUMNS = [USER] + FEATURE_COLUMNS
