"""Parameters the packaged reports run with when the caller gives none.

They describe the sample data the reports ship with: its clock at the end
of the span and the ranges worth looking at. Scheduled runs pass their own
clock (the current local time) and ranges.
"""

# Local clock of a roll-up run at the end of the sample span.
REPORT_NOW = "2023-11-14 02:00:00"
# Ingest instant stamped on snapshot ticks when none is given (UTC).
INGEST_NOW = "2023-11-01 12:00:00Z"
# Local hour range of the lake scan report.
SCAN_FROM, SCAN_TO = "2023-10-28 00:00:00", "2023-10-30 00:00:00"
# Local hour range recomputed by the backfill report.
BACKFILL_FROM, BACKFILL_TO = "2023-10-25 00:00:00", "2023-10-27 00:00:00"
# Grace period of the windowed stream statistics.
GRACE = "10 minutes"
# Rows shown by the file preview.
PREVIEW_ROWS = 20
