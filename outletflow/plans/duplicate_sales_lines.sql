-- Sales lines stored more than once, identical in every column.
SELECT partner_id, sku, partner_sku, year, month, quantity_sold, total_value, loaded_at,
       count(*) AS copies
FROM outlet_sales
GROUP BY partner_id, sku, partner_sku, year, month, quantity_sold, total_value, loaded_at
HAVING count(*) > 1
