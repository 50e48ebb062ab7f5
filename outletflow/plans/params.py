"""Default arguments of the parameterised jobs, used when a job is run over
a folder of tables without explicit arguments (``outletflow.jobs``)."""

import datetime as dt

OUTLET_ID = 101
YEAR = 2025
MONTH = "March"
OUTLET_NAME = "Halvard Mall Irongate Mall Level 2"
PARTNER_TAG = "Halvard Mall"
OPENING_AS_OF = dt.date(2025, 4, 15)
DISPATCH_AS_OF = dt.date(2025, 12, 31)
LATE_DAYS = 31
PAGE_COLUMN = "total_value"
PAGE_DESCENDING = True
PAGE = 0
DUE_YEAR = 2026
DUE_MONTH = "March"
SUGGESTIONS = 10
FORECAST_YEAR = 2025
FORECAST_MONTH = "January"
SNAPSHOT_CUTS = tuple(dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc) for year in (2023, 2024, 2025, 2026))
SNAPSHOTS_KEPT = 2
STOCK_AS_OF = dt.date(2025, 12, 31)
PRICE_FACTOR = 3
BASKET_SHARE = 0.01
FIRST_MONTH, LAST_MONTH = (2021, 1), (2025, 12)  # year and month number
RESTATED_BEFORE = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
RESTATED_AFTER = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
