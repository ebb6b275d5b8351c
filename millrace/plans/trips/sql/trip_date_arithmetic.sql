SELECT pickup, dropoff,
       date_diff('year', pickup, dropoff) AS diff_years,
       date_diff('quarter', pickup, dropoff) AS diff_quarters,
       date_diff('month', pickup, dropoff) AS diff_months,
       (dropoff::DATE - pickup::DATE - dayofweek(dropoff) + dayofweek(pickup)) // 7 AS diff_weeks,
       date_diff('day', pickup, dropoff) AS diff_days,
       date_diff('hour', pickup, dropoff) AS diff_hours,
       date_diff('minute', pickup, dropoff) AS diff_minutes,
       date_diff('second', pickup, dropoff) AS diff_seconds,
       date_diff('millisecond', pickup, dropoff) AS diff_milliseconds,
       date_diff('microsecond', pickup, dropoff) AS diff_microseconds,
       pickup + INTERVAL 1 MONTH AS month_later,
       date_trunc('month', pickup)::DATE AS month_start,
       last_day(pickup) AS month_end,
       (date_trunc('quarter', pickup) + INTERVAL 3 MONTH)::DATE - 1 AS quarter_end,
       make_date(year(pickup), 12, 31) AS year_end
FROM (SELECT lpep_pickup_datetime AS pickup, lpep_dropoff_datetime AS dropoff FROM green_trips)
