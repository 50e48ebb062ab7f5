-- Sales lines priced over three times, or under a third of, the product's median unit price.
WITH priced AS (
  SELECT *,
         coalesce(sku, partner_sku) AS code,
         TRY_CAST(regexp_extract(quantity_sold, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER) AS q,
         TRY_CAST(regexp_extract(total_value, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER) AS v
  FROM outlet_sales
),
usual AS (
  SELECT *, v / q AS unit_price, quantile_disc(v / q, 0.5) OVER (PARTITION BY code) AS usual_price
  FROM priced
  WHERE code IS NOT NULL AND q > 0 AND v > 0
)
SELECT * EXCLUDE (code, q, v)
FROM usual
WHERE unit_price > 3 * usual_price OR unit_price < usual_price / 3
