-- Usable sales lines, each once, with full month names and integer measures.
WITH names AS (SELECT unnest(['January', 'February', 'March', 'April', 'May', 'June', 'July',
                                    'August', 'September', 'October', 'November', 'December']) AS name),
lines AS (
  SELECT s.*, name, TRY_CAST(regexp_extract(quantity_sold, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER) AS quantity,
         TRY_CAST(regexp_extract(total_value, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER) AS value
  FROM outlet_sales s
  JOIN names ON length(lower(regexp_replace(month, '^[\x09-\x0D\x20\x{A0}]+|[\x09-\x0D\x20\x{A0}]+$', '', 'g'))) >= 3
            AND starts_with(lower(name), lower(regexp_replace(month, '^[\x09-\x0D\x20\x{A0}]+|[\x09-\x0D\x20\x{A0}]+$', '', 'g')))
)
SELECT partner_id, sku, partner_sku, year, name AS month, quantity AS quantity_sold, value AS total_value,
       count(*) AS copies, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM lines
WHERE year IS NOT NULL
  AND (quantity_sold IS NULL OR quantity IS NOT NULL)
  AND (lines.total_value IS NULL OR value IS NOT NULL)
GROUP BY ALL
