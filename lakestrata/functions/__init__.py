"""Column expressions for cleaning and reading the feeds' text fields."""

from lakestrata.functions.parse import (
    as_bigint,
    as_day,
    as_decimal,
    as_int,
    clean_lower,
    csv_field_count,
    file_name_of,
    path_segment,
    year_month_prefix,
)
