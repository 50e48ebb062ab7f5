-- Uncatalogued sales lines with the catalog code most often seen beside their partner code.
WITH codes AS (SELECT DISTINCT sku FROM product_catalog WHERE sku IS NOT NULL),
pairs AS (
  SELECT partner_sku, sku, count(*) AS n
  FROM outlet_sales
  WHERE sku IN (FROM codes) AND partner_sku NOT IN (FROM codes)
  GROUP BY ALL
),
likely AS (
  SELECT partner_sku, sku AS likely_sku, n AS evidence_lines
  FROM pairs
  QUALIFY row_number() OVER (PARTITION BY partner_sku ORDER BY n DESC, sku) = 1
)
SELECT s.*, likely_sku, evidence_lines
FROM outlet_sales s LEFT JOIN likely USING (partner_sku)
WHERE NOT EXISTS (SELECT 1 FROM codes c WHERE c.sku = s.sku OR c.sku = s.partner_sku)
