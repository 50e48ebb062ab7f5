-- Runs of months without a report per outlet, up to March 2026.
WITH names AS (SELECT unnest(['January', 'February', 'March', 'April', 'May', 'June', 'July',
                                    'August', 'September', 'October', 'November', 'December']) AS name, unnest(range(12)) AS number),
reported AS (
  SELECT DISTINCT partner_id, year * 12 + number AS period
  FROM outlet_sales
  JOIN names ON length(lower(regexp_replace(month, '^[\x09-\x0D\x20\x{A0}]+|[\x09-\x0D\x20\x{A0}]+$', '', 'g'))) >= 3
            AND starts_with(lower(name), lower(regexp_replace(month, '^[\x09-\x0D\x20\x{A0}]+|[\x09-\x0D\x20\x{A0}]+$', '', 'g')))
  WHERE partner_id IS NOT NULL AND year IS NOT NULL AND year * 12 + number <= 2026 * 12 + 2
),
missing AS (
  SELECT partner_id, period
  FROM (SELECT partner_id, unnest(range(min(period), 2026 * 12 + 3)) AS period FROM reported GROUP BY partner_id)
  ANTI JOIN reported USING (partner_id, period)
),
runs AS (
  SELECT partner_id, min(period) AS first, max(period) AS last, count(*) AS n
  FROM (SELECT *, period - row_number() OVER (PARTITION BY partner_id ORDER BY period) AS run FROM missing)
  GROUP BY partner_id, run
)
SELECT partner_id,
       CAST(first // 12 AS INTEGER) AS from_year, (SELECT name FROM names WHERE number = first % 12) AS from_month,
       CAST(last // 12 AS INTEGER) AS to_year, (SELECT name FROM names WHERE number = last % 12) AS to_month,
       n AS months_missing, last = 2026 * 12 + 2 AS still_missing
FROM runs
