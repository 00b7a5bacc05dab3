"""Period labels of monthly (``taxi_data_MM-YYYY.csv``) and yearly (``taxi_data_YYYY.csv``) trip files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A monthly trip file name: month 01-12, a hyphen, a four-digit year.
MONTHLY_FILE_PATTERN = r"^taxi_data_(0[1-9]|1[0-2])-([0-9]{4})\.csv\z"

# The name of a monthly or yearly trip file, without anchors or groups.
TRIP_FILE_PATTERN = r"taxi_data_(?:(?:0[1-9]|1[0-2])-)?[0-9]{4}\.csv"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(c) -> Column:
    """The last path component of a file path or name."""
    return F.regexp_extract(_col(c), r"([^/]*)\z", 1)


def is_monthly_file(c) -> Column:
    return base_name(c).rlike(MONTHLY_FILE_PATTERN)


def file_year(c) -> Column:
    """Year of a monthly file name, NULL for any other name."""
    name = base_name(c)
    return F.when(name.rlike(MONTHLY_FILE_PATTERN),
                  F.regexp_extract(name, MONTHLY_FILE_PATTERN, 2).cast("int"))


def file_month(c) -> Column:
    """Month of a monthly file name, NULL for any other name."""
    name = base_name(c)
    return F.when(name.rlike(MONTHLY_FILE_PATTERN),
                  F.regexp_extract(name, MONTHLY_FILE_PATTERN, 1).cast("int"))


def period_label(year_col, month_col) -> Column:
    """``MM-YYYY`` text for a year and month."""
    return F.format_string("%02d-%04d", _col(month_col), _col(year_col))


def monthly_file_name(year_col, month_col) -> Column:
    return F.concat(F.lit("taxi_data_"), period_label(year_col, month_col), F.lit(".csv"))


def file_period(c) -> Column:
    """``MM-YYYY`` of a monthly and ``YYYY`` of a yearly trip file name, NULL for any other name."""
    name = base_name(c)
    return F.when(name.rlike(f"^{TRIP_FILE_PATTERN}\\z"), F.regexp_extract(name, r"^taxi_data_(.*)\.csv\z", 1))
