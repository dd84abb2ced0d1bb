"""Default business dates and reporting periods for jobs."""

from datetime import date

from motorpool.functions.dates import Period

# The export date of the stored tables, and the date on which requests are processed.
EXPORT_DATE = date(2024, 7, 1)
RUN_DATE = date(2024, 10, 1)

# The start of the last quarter before the export. Models are trained on data before this date.
LAST_QUARTER_START = date(2024, 4, 1)

# The start of the last month before the export. Earlier records may be withdrawn.
LAST_MONTH_START = date(2024, 6, 1)

REPORT_PERIOD = Period(date(2024, 1, 15), date(2024, 1, 31))
BUSINESS_YEAR = Period(date(2023, 7, 1), date(2024, 6, 30))
BUSINESS_QUARTERS = (
    Period(date(2023, 7, 1), date(2023, 9, 30)),
    Period(date(2023, 10, 1), date(2023, 12, 31)),
    Period(date(2024, 1, 1), date(2024, 3, 31)),
    Period(date(2024, 4, 1), date(2024, 6, 30)),
)
FORECAST_HISTORY = Period(date(2023, 7, 1), date(2024, 6, 2))
PLANNING_HORIZON = Period(date(2023, 7, 1), date(2024, 12, 31))

# One period per row of the revenue statement.
STATEMENT_PERIODS = (
    REPORT_PERIOD,
    Period(date(2024, 2, 29), date(2024, 2, 29)),
    PLANNING_HORIZON,
    Period(date(2022, 1, 1), date(2022, 12, 31)),
)
