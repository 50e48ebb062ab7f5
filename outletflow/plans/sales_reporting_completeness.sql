-- Lines and value of each sales month that had been reported after each delay.
WITH lines AS (
  SELECT year, month, TRY_CAST(regexp_extract(total_value, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER) AS value,
         greatest(0, year(loaded_at) * 12 + month(loaded_at) - year * 12 - list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July',
                                    'August', 'September', 'October', 'November', 'December'], month)) AS delay
  FROM outlet_sales
  WHERE year IS NOT NULL AND list_contains(['January', 'February', 'March', 'April', 'May', 'June', 'July',
                                    'August', 'September', 'October', 'November', 'December'], month)
),
delays AS (SELECT DISTINCT year, month, delay FROM lines),
reported AS (
  SELECT d.year, d.month, d.delay, count(*) AS n, coalesce(sum(l.value), 0) AS value
  FROM delays d JOIN lines l ON l.year = d.year AND l.month = d.month AND l.delay <= d.delay
  GROUP BY ALL
)
SELECT year, month, CAST(delay AS BIGINT) AS delay_months, n AS reported_lines,
       CAST(value AS BIGINT) AS reported_value,
       CAST(value AS DOUBLE) / nullif(last_value(value) OVER (
         PARTITION BY year, month ORDER BY delay
         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS value_share
FROM reported
