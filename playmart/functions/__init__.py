"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from playmart.functions.expressions import (
    calendar_parts,
    cast_coordinate,
    cast_int,
    cast_long,
    concat_key,
    floor_div,
    iso_day_of_week,
    iso_week_start,
    round_duration,
    utc_date,
    utc_hour,
    utc_hour_start,
    utc_seconds_ntz,
    weekday_flag,
)
