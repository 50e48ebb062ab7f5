-- Whole sales lines whose partner code is NOT IN the catalog codes.
SELECT *
FROM outlet_sales
WHERE partner_sku NOT IN (SELECT sku FROM product_catalog)
