-- Sales per outlet listing and division, matching the outlet's code only.
WITH lines AS (
  SELECT *,
         coalesce(sku, partner_sku) AS code,
         TRY_CAST(regexp_extract(quantity_sold, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER) AS q,
         TRY_CAST(regexp_extract(total_value, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER) AS v
  FROM outlet_sales
)
SELECT l.partner_id AS id,
       o.partner_name_location AS name,
       o.location,
       c.sub_division,
       c.division,
       count(DISTINCT l.code) AS sku_unique_count,
       CAST(sum(l.q) AS BIGINT) AS total_quantity,
       CAST(sum(l.v) AS BIGINT) AS total_value
FROM lines l
LEFT JOIN outlets o ON l.partner_id = o.partner_id
LEFT JOIN product_catalog c ON c.sku = l.partner_sku
WHERE c.division IS NOT NULL OR c.sub_division IS NOT NULL
GROUP BY l.partner_id, o.partner_name_location, o.location, c.sub_division, c.division
