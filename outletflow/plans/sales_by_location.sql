-- Distinct products, units and value per outlet town.
WITH lines AS (
  SELECT *,
         coalesce(sku, partner_sku) AS code,
         TRY_CAST(regexp_extract(quantity_sold, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER) AS q,
         TRY_CAST(regexp_extract(total_value, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER) AS v
  FROM outlet_sales
)
SELECT o.location,
       count(DISTINCT l.code) AS sku_unique_count,
       CAST(sum(l.q) AS BIGINT) AS total_quantity,
       CAST(sum(l.v) AS BIGINT) AS total_value
FROM lines l
LEFT JOIN outlets o ON l.partner_id = o.partner_id
GROUP BY o.location
