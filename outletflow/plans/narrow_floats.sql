-- One outlet name's product-code rows in March 2025, units and value as
-- 32-bit floats.
WITH lines AS (
  SELECT *,
         coalesce(sku, partner_sku) AS code,
         TRY_CAST(regexp_extract(quantity_sold, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER) AS q,
         TRY_CAST(regexp_extract(total_value, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER) AS v
  FROM outlet_sales
),
sku_summary AS (
SELECT l.partner_id AS id,
       o.partner_name_location AS name,
       l.year,
       l.month,
       l.partner_sku,
       l.sku,
       c.division,
       count(DISTINCT l.code) AS sku_unique_count,
       CAST(sum(l.q) AS BIGINT) AS total_quantity,
       CAST(sum(l.v) AS BIGINT) AS total_value
FROM lines l
LEFT JOIN outlets o ON l.partner_id = o.partner_id
LEFT JOIN product_catalog c ON c.sku = l.partner_sku OR c.sku = l.sku
GROUP BY l.partner_id, o.partner_name_location, l.year, l.month, l.partner_sku, l.sku, c.division
),
filled AS (
  SELECT coalesce(CAST(id AS VARCHAR), 'Not Found') AS id,
         coalesce(name, 'Not Found') AS name,
         year, month,
         coalesce(partner_sku, 'Not Found') AS partner_sku,
         coalesce(sku, 'Not Found') AS sku,
         coalesce(division, 'Not Found') AS division,
         coalesce(sku_unique_count, 0) AS sku_unique_count,
         coalesce(total_quantity, 0) AS total_quantity,
         coalesce(total_value, 0) AS total_value
  FROM sku_summary
)
SELECT id, name, year, month, partner_sku, sku, division, sku_unique_count,
       CAST(CAST(total_quantity AS DOUBLE) AS FLOAT) AS total_quantity,
       CAST(CAST(total_value AS DOUBLE) AS FLOAT) AS total_value
FROM filled WHERE year = 2025 AND month = 'March' AND name = 'Halvard Mall Irongate Mall Level 2'
