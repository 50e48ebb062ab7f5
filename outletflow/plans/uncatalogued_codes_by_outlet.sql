-- Raw seller codes per outlet whose product code is not in the catalog.
SELECT DISTINCT d.partner_id, d.sku AS missing_skus
FROM dispatch_lines d
WHERE NOT EXISTS (
  SELECT 1 FROM product_catalog c WHERE c.sku = coalesce(d.sku, d.partner_sku)
)
