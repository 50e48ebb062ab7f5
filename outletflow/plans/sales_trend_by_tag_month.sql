-- Each partner tag's monthly units and value beside the previous calendar
-- month's, with the change in value in percent.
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
),
tag_month AS (
  SELECT partner_tag, year, month,
         CAST(coalesce(sum(sku_unique_count), 0) AS BIGINT) AS sku_unique_count,
       CAST(coalesce(sum(total_quantity), 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(sum(total_value), 0) AS BIGINT) AS total_value
  FROM clean
  WHERE partner_tag IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
  GROUP BY partner_tag, year, month
),
indexed AS (
  SELECT *,
         year * 12 + list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July',
                                    'August', 'September', 'October', 'November', 'December'], month) - 1 AS period
  FROM tag_month
)
SELECT cur.partner_tag, cur.year, cur.month, cur.total_quantity, cur.total_value,
       prev.total_quantity AS previous_quantity,
       prev.total_value AS previous_value,
       CASE WHEN prev.total_value <> 0
            THEN round((cur.total_value - prev.total_value) * 100.0 / prev.total_value, 2) END
         AS value_change_pct
FROM indexed cur
LEFT JOIN indexed prev ON prev.partner_tag = cur.partner_tag AND prev.period + 1 = cur.period
