-- Deliveries with the units left of them on 31 December 2025, units sold being
-- taken from the oldest first.
WITH delivered AS (
  SELECT partner_id,
         coalesce(sku, partner_sku) AS product_code,
         CASE WHEN regexp_full_match(issue_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(issue_date, '%d/%m/%Y') AS DATE) END AS issued_on,
         TRY_CAST(regexp_extract(total_quantity, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER) AS units
  FROM dispatch_lines
),
days AS (
  SELECT partner_id, product_code, issued_on, CAST(sum(units) AS BIGINT) AS units_delivered
  FROM delivered
  WHERE units > 0 AND issued_on IS NOT NULL AND partner_id IS NOT NULL AND product_code IS NOT NULL
  GROUP BY ALL
),
sold AS (
  SELECT partner_id, coalesce(sku, partner_sku) AS product_code,
         greatest(sum(TRY_CAST(regexp_extract(quantity_sold, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER)), 0) AS units_sold
  FROM outlet_sales
  GROUP BY ALL
),
-- Units sold that are left for a delivery after all earlier ones are used up.
open AS (
  SELECT d.*, coalesce(s.units_sold, 0) - coalesce(sum(d.units_delivered) OVER (
           PARTITION BY d.partner_id, d.product_code ORDER BY d.issued_on
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS to_take
  FROM days d
  LEFT JOIN sold s ON s.partner_id = d.partner_id AND s.product_code = d.product_code
)
SELECT partner_id, product_code, issued_on, units_delivered,
       CAST(units_delivered - least(units_delivered, greatest(to_take, 0)) AS BIGINT) AS units_left,
       date_diff('day', issued_on, DATE '2025-12-31') AS age_days
FROM open
