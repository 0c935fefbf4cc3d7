"""A hand-built log and user table whose expected results were derived by hand.

Every row is made up for the tests.  Row comments name the rule each row pins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickfeatures.schema import LOG_COLUMNS

USERS = [
    ("U1", "2018-05-01 08:00:00.000000+00:00", "A"),
    ("U2", "2017-05-28 23:59:59", "B"),
    ("U3", "2018-04-28", None),
    ("U4", None, "C"),
    ("U5", "2018-05-30", "A"),
    ("U6", "2018-05-27", "B"),
]

# (client, time text, product, user, activity, OS)
LOG = [
    ("W1", "2018-05-06 23:59:59.999", "Pr9", "U1", "pageload", "Windows"),  # before the start: dropped
    ("W1", None, "pr9", "U1", "click", "Windows"),  # takes the time above, then dropped
    ("W1", "2018-05-07 00:00:00.000", "Pr2", "U1", "PAGELOAD", "Windows"),  # start is included
    ("W1", "2018-05-13 00:00:00.000", "Pr1", "U1", "pageload", "windows"),  # on the long-window edge
    ("W1", "1526810400000000000", "pr2", "U1", "pageload", "Android"),  # epoch nanoseconds
    ("W1", "2018-05-20 11:00:00.000", "PR2", "U1", "pageload", "Windows"),
    ("W1", "2018-05-21 00:00:00.000", "Pr3", "U1", "CLICK", "WINDOWS"),  # on the short-window edge
    ("W1", "2018-05-21 09:00:00.000", None, "U1", None, "Windows"),  # previous row donates pr3, CLICK
    ("W1", "2018-05-22 09:00:00.000", None, "U1", None, "Android"),  # no donor: user's modes
    ("W1", "2018-05-27 23:59:59.999", "Pr4", "U1", "pageload", "Windows"),
    ("W1", "2018-05-28 00:00:00.000", "Pr5", "U1", "pageload", "Windows"),  # end is excluded
    ("W2", "2018-05-23 08:00:00.000", "Pr6", None, "pageload", "Linux"),  # anonymous donor
    ("W2", "2018-05-23 09:00:00.000", None, "U2", None, "Linux"),
    ("W2", "2018-05-24 09:00:00.000", "Pr7", "U2", "pageload", None),
    ("W3", None, "Pr8", "U2", "click", None),  # takes the user's earliest time
    ("W4", "2018-05-10 12:00:00.000", "Pr1", "U4", "pageload", "Mac OS X"),
    ("W5", None, "Pr1", "U5", "click", "Android"),  # no time donor at all: dropped
    ("W6", "2018-05-25 10:00:00.000", "Pr1", "U6", "click", "iOS"),  # a repeated row: both count
    ("W6", "2018-05-25 10:00:00.000", "Pr1", "U6", "click", "iOS"),
    ("W7", "2018-05-26 10:00:00.000", "Pr1", "U9", "pageload", "Windows"),  # unlisted user
    ("W8", "2018-05-26 11:00:00.000", None, None, None, "Windows"),  # anonymous: stays NULL
    ("W1", None, "pr4", "U1", "click", "Windows"),  # takes the time of Pr4 after case folding
]

EXPECTED_FEATURES = [
    ("U1", 3, 4, 27, "pr2", "windows", "pr4", 2, 3),
    ("U2", 2, 3, 365, "pr7", None, "pr7", 2, 1),
    ("U3", 0, 0, 30, "Product101", None, "Product101", 0, 0),
    ("U4", 0, 0, None, "Product101", "mac os x", "pr1", 0, 0),
    ("U5", 0, 0, -2, "Product101", None, "Product101", 0, 0),
    ("U6", 1, 1, 1, "Product101", "ios", "Product101", 0, 2),
]


def users_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(USERS, "UserID string, SignupDate string, UserSegment string")


def logs_df(spark: SparkSession, rows=LOG) -> DataFrame:
    full = [(c, t, p, u, a, None, o, None, None) for c, t, p, u, a, o in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in LOG_COLUMNS))
