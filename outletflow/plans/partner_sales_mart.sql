-- Curated sales per outlet, product and month, with the one value that each outlet's
-- and product's listings agree on.
WITH names AS (SELECT unnest(['January', 'February', 'March', 'April', 'May', 'June', 'July',
                                    'August', 'September', 'October', 'November', 'December']) AS name),
lines AS (
  SELECT s.*, name, TRY_CAST(regexp_extract(quantity_sold, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER) AS quantity,
         TRY_CAST(regexp_extract(total_value, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER) AS value
  FROM outlet_sales s
  JOIN names ON length(lower(regexp_replace(month, '^[\x09-\x0D\x20\x{A0}]+|[\x09-\x0D\x20\x{A0}]+$', '', 'g'))) >= 3
            AND starts_with(lower(name), lower(regexp_replace(month, '^[\x09-\x0D\x20\x{A0}]+|[\x09-\x0D\x20\x{A0}]+$', '', 'g')))
),
curated AS (
  SELECT partner_id, sku, partner_sku, year, name AS month, quantity AS quantity_sold, value AS total_value,
         count(*) AS copies, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM lines
  WHERE year IS NOT NULL
    AND (quantity_sold IS NULL OR quantity IS NOT NULL)
    AND (lines.total_value IS NULL OR value IS NOT NULL)
  GROUP BY ALL
),
coded AS (
  SELECT *, CASE WHEN sku IN (SELECT sku FROM product_catalog WHERE sku IS NOT NULL) THEN sku
                 WHEN partner_sku IN (SELECT sku FROM product_catalog WHERE sku IS NOT NULL) THEN partner_sku
                 ELSE coalesce(sku, partner_sku) END AS product_code
  FROM curated
),
outlet_values AS (
  SELECT partner_id,
         list(DISTINCT regexp_replace(partner_name_location, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g')) FILTER (partner_name_location IS NOT NULL) AS names,
         list(DISTINCT regexp_replace(location, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g')) FILTER (location IS NOT NULL) AS towns,
         list(DISTINCT regexp_replace(partner, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g')) FILTER (partner IS NOT NULL) AS tags
  FROM outlets
  GROUP BY partner_id
),
product_values AS (
  SELECT sku,
         list(DISTINCT regexp_replace(division, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g')) FILTER (division IS NOT NULL) AS divisions,
         list(DISTINCT regexp_replace(sub_division, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g')) FILTER (sub_division IS NOT NULL) AS sub_divisions
  FROM product_catalog
  GROUP BY sku
)
SELECT c.partner_id,
       any_value(CASE WHEN len(names) = 1 THEN names[1] END) AS outlet_name,
       any_value(CASE WHEN len(towns) = 1 THEN towns[1] END) AS location,
       any_value(CASE WHEN len(tags) = 1 THEN tags[1] END) AS partner_tag,
       c.product_code,
       any_value(CASE WHEN len(divisions) = 1 THEN divisions[1] END) AS division,
       any_value(CASE WHEN len(sub_divisions) = 1 THEN sub_divisions[1] END) AS sub_division,
       c.year, c.month,
       CAST(sum(c.quantity_sold) AS BIGINT) AS total_quantity,
       CAST(sum(c.total_value) AS BIGINT) AS total_value
FROM coded c
LEFT JOIN outlet_values o ON o.partner_id = c.partner_id
LEFT JOIN product_values p ON p.sku = c.product_code
GROUP BY c.partner_id, c.product_code, c.year, c.month
