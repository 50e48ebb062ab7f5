-- Totals per tag, sales month and division that changed between the lines loaded by
-- 1 July 2025 and those loaded by 1 January 2026.
WITH cuts AS (
  SELECT unnest([TIMESTAMPTZ '2025-07-01 00:00:00+00', TIMESTAMPTZ '2026-01-01 00:00:00+00']) AS cut
),
lines AS (
  SELECT *,
         coalesce(sku, partner_sku) AS code,
         TRY_CAST(regexp_extract(quantity_sold, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER) AS q,
         TRY_CAST(regexp_extract(total_value, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER) AS v
  FROM outlet_sales
  JOIN cuts ON loaded_at <= cut
),
division_summary AS (
SELECT l.cut,
       l.partner_id AS id,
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
GROUP BY l.cut, l.partner_id, o.partner, o.partner_name_location, l.year, l.month, c.division
),
clean AS (
  SELECT d.cut, d.id,
         regexp_replace(d.partner_tag, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g') AS partner_tag,
         d.name, d.year, d.month, d.division,
         d.sku_unique_count, d.total_quantity, d.total_value
  FROM division_summary d
),
tag_month_division AS (
  SELECT cut, partner_tag, year, month, division,
         CAST(coalesce(sum(sku_unique_count), 0) AS BIGINT) AS sku_unique_count,
       CAST(coalesce(sum(total_quantity), 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(sum(total_value), 0) AS BIGINT) AS total_value
  FROM clean
  WHERE partner_tag IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND division IS NOT NULL
  GROUP BY cut, partner_tag, year, month, division
)
SELECT a.partner_tag, a.year, a.month, a.division,
       b.sku_unique_count AS skus_before, a.sku_unique_count AS skus_after,
       b.total_quantity AS quantity_before, a.total_quantity AS quantity_after,
       b.total_value AS value_before, a.total_value AS value_after
FROM (SELECT * FROM tag_month_division WHERE cut > TIMESTAMPTZ '2025-07-01 00:00:00+00') a
LEFT JOIN (SELECT * FROM tag_month_division WHERE cut = TIMESTAMPTZ '2025-07-01 00:00:00+00') b
  ON b.partner_tag = a.partner_tag AND b.year = a.year AND b.month = a.month AND b.division = a.division
WHERE (a.sku_unique_count, a.total_quantity, a.total_value)
      IS DISTINCT FROM (b.sku_unique_count, b.total_quantity, b.total_value)
