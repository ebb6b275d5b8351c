WITH shape AS (
    SELECT stddev_samp(total) * pow(count(total), -0.2) AS h,
           min(total) - 3 * h AS low, max(total) + 3 * h AS high
    FROM vehicle_sales
    HAVING count(DISTINCT total) > 1
), grid AS (
    SELECT h, point_no::INT AS point_no, low + point_no * (high - low) / 199 AS grid_value
    FROM (SELECT *, unnest(range(200)) AS point_no FROM shape)
), curve AS (
    SELECT *, (SELECT avg(exp(-0.5 * pow((grid_value - total) / h, 2))) FROM vehicle_sales)
              / (h * sqrt(2 * pi())) AS height
    FROM grid
)
SELECT point_no, grid_value, if(height < 1e-30, 0, height) AS density FROM curve
