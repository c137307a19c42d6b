"""Shared pieces of the DuckDB statements that state what the reports return.

The statements run over views named after the tables; they are the
independent check of each report, so they spell every rule out in SQL.
"""

# The float-rate rule: trimmed decimal or scientific text rounded to the
# nearest 32-bit float (overflow to infinity), NaN and Infinity in any case
# with a sign, anything else null. ``{c}`` is the rate column.
FLOAT_RATE_TEMPLATE = (
    "(CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN CASE WHEN abs(TRY_CAST(trim({c}) AS DOUBLE)) >= 3.4028235677973366e38 "
    "THEN (CASE WHEN trim({c}) LIKE '-%' THEN '-inf' ELSE 'inf' END)::FLOAT "
    "ELSE TRY_CAST(trim({c}) AS FLOAT) END "
    "WHEN regexp_full_match(lower(trim({c})), '[+-]?nan') THEN 'nan'::FLOAT "
    "WHEN regexp_full_match(lower(trim({c})), '[+-]?infinity') "
    "THEN (CASE WHEN trim({c}) LIKE '-%' THEN '-inf' ELSE 'inf' END)::FLOAT END)"
)

FLOAT_RATE = FLOAT_RATE_TEMPLATE.format(c="rate")

# Local directory hour of a lake row.
DIR_HOUR = "make_timestamp(year, month, day, hour, 0, 0)"

# Local wall clock (Asia/Jerusalem) of an instant column ``{c}``.
LOCAL_TEMPLATE = "timezone('Asia/Jerusalem', {c})"

# Greatest ledger value truncated to its hour.
LEDGER_MARK = "(SELECT max(date_trunc('hour', insert_timestamp)) FROM progress_log)"

# Roll-up mark: the ledger's, else the lake's earliest directory hour.
ROLLUP_MARK = f"coalesce({LEDGER_MARK}, (SELECT min({DIR_HOUR}) FROM lake_ticks))"

# End of the closed hours of the packaged roll-up reports (local).
REPORT_END = "TIMESTAMP '2023-11-14 02:00:00'"
