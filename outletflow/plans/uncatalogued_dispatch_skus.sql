-- Raw seller codes of outlet 101's delivery lines whose product code is
-- not in the catalog.
SELECT DISTINCT d.sku AS missing_skus
FROM dispatch_lines d
LEFT JOIN product_catalog c ON c.sku = coalesce(d.sku, d.partner_sku)
WHERE d.partner_id = 101 AND c.sku IS NULL
