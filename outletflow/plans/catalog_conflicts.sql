-- Catalog codes listed with more than one distinct product hierarchy.
SELECT sku, count(*) AS versions
FROM (SELECT DISTINCT sku, division, sub_division FROM product_catalog WHERE sku IS NOT NULL)
GROUP BY sku
HAVING count(*) > 1
