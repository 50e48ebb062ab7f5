-- Cleaned division summary rows of March 2025 (opening period for 2025-04-15).
WITH lines AS (
  SELECT *,
         coalesce(sku, partner_sku) AS code,
         TRY_CAST(regexp_extract(quantity_sold, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER) AS q,
         TRY_CAST(regexp_extract(total_value, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER) AS v
  FROM outlet_sales
),
division_summary AS (
SELECT l.partner_id AS id,
       o.partner AS partner_tag,
       o.partner_name_location AS name,
       l.year,
       l.month,
       c.division,
       count(DISTINCT l.code) AS sku_unique_count,
       CAST(sum(l.q) AS BIGINT) AS total_quantity,
       CAST(sum(l.v) AS BIGINT) AS total_value
FROM lines l
LEFT JOIN outlets o ON l.partner_id = o.partner_id
LEFT JOIN product_catalog c ON c.sku = l.partner_sku OR c.sku = l.sku
GROUP BY l.partner_id, o.partner, o.partner_name_location, l.year, l.month, c.division
),
clean AS (
  SELECT d.id,
         regexp_replace(d.partner_tag, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g') AS partner_tag,
         d.name, d.year, d.month, d.division,
         d.sku_unique_count, d.total_quantity, d.total_value
  FROM division_summary d
)
SELECT * FROM clean WHERE year = 2025 AND month = 'March'
