-- Sales line contents loaded at more than one time.
SELECT partner_id, sku, partner_sku, year, month, quantity_sold, total_value,
       count(DISTINCT loaded_at) AS loads,
       min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM outlet_sales
GROUP BY partner_id, sku, partner_sku, year, month, quantity_sold, total_value
HAVING count(DISTINCT loaded_at) > 1
