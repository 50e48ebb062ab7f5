-- The ten best-selling catalog products of each outlet's tag that the outlet never had.
WITH tags AS (
  SELECT * FROM (
    SELECT DISTINCT partner_id, regexp_replace(partner, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g') AS partner_tag
    FROM outlets WHERE partner_id IS NOT NULL)
  WHERE partner_tag <> ''
),
sold AS (
  SELECT partner_tag, coalesce(sku, partner_sku) AS code, CAST(sum(TRY_CAST(regexp_extract(total_value, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER)) AS BIGINT) AS tag_value
  FROM outlet_sales JOIN tags USING (partner_id)
  GROUP BY ALL
),
held AS (
  SELECT partner_id, sku AS code FROM outlet_sales UNION SELECT partner_id, partner_sku FROM outlet_sales
  UNION SELECT partner_id, sku FROM dispatch_lines UNION SELECT partner_id, partner_sku FROM dispatch_lines
)
SELECT partner_id, partner_tag,
       CAST(row_number() OVER (PARTITION BY partner_id, partner_tag ORDER BY tag_value DESC, code) AS INTEGER) AS suggestion_rank,
       code AS sku, tag_value
FROM tags JOIN sold USING (partner_tag)
WHERE tag_value > 0
  AND code IN (SELECT sku FROM product_catalog WHERE sku IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM held h WHERE h.partner_id = tags.partner_id AND h.code = sold.code)
QUALIFY suggestion_rank <= 10
