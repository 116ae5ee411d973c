"""Default report parameters of the dashboard jobs (each job takes overrides)."""

REPORT_DATE = "2024-03-06"
INCREMENTAL_CUT = "2024-03-07 12:00:00"
AGE_AS_OF = "2024-03-11"
SEARCH_KEYWORD = "smart PHONE"
SEARCH_PAGE = 2
SEARCH_PAGE_SIZE = 20
PROVINCE_BAND_WIDTH = 100
BATCH_HOURS = 6
