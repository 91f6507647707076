"""Default job parameters. Dates are fixed because jobs never read the system clock."""

from datetime import date, datetime

AS_OF = date(2023, 7, 31)
EXTRACTED_AT = datetime(2023, 8, 1, 7, 30)
REFRESHED_AT = datetime(2023, 9, 25, 12)
BACKFILL_DATES = tuple(date(2023, month, 1) for month in range(1, 8))
FEATURE_SET = "list_20"
