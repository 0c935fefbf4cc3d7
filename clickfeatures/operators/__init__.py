"""DataFrame -> DataFrame building blocks.

- ``normalize``  time parsing, case folding, the reporting-range filter
- ``impute``     group-minimum, previous-row and most-frequent-value fills
- ``features``   the eight per-user features and their generic parts
- ``reports``    daily, hourly, per-country, per-OS and per-product reports
- ``quality``    duplicate, unreadable-time, hot-client and delivery checks
- ``approx``     bounded-memory estimates
- ``identity``   user ids linked through shared clients
- ``segments``   behaviour groups and segment prediction with Spark ML
- ``skew``       merging copies, busy-key lists, bounded expansion
"""
