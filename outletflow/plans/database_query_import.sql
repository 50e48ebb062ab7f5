-- Lines, units and value per outlet listing and sales month.
SELECT s.partner_id,
       o.partner_name_location AS name,
       s.year,
       s.month,
       count(*) AS lines,
       CAST(sum(TRY_CAST(regexp_extract(s.quantity_sold, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER)) AS BIGINT) AS total_quantity,
       CAST(sum(TRY_CAST(regexp_extract(s.total_value, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER)) AS BIGINT) AS total_value
FROM outlet_sales s
LEFT JOIN outlets o ON s.partner_id = o.partner_id
GROUP BY s.partner_id, o.partner_name_location, s.year, s.month
