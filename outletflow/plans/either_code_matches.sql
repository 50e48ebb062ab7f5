-- Sales lines paired with every catalog row either product code names.
SELECT s.partner_id, s.sku, s.partner_sku, s.year, s.month, s.quantity_sold, s.total_value,
       s.loaded_at, c.sku AS catalog_sku, c.division, c.sub_division
FROM outlet_sales s
LEFT JOIN product_catalog c ON c.sku = s.partner_sku OR c.sku = s.sku
