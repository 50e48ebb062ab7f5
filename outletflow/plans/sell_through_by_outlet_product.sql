-- Units sent against units reported sold per outlet id and product code.
WITH units AS (
  SELECT partner_id, coalesce(sku, partner_sku) AS product_code,
         TRY_CAST(regexp_extract(total_quantity, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER) AS sent, CAST(NULL AS INTEGER) AS sold
  FROM dispatch_lines
  UNION ALL
  SELECT partner_id, coalesce(sku, partner_sku),
         CAST(NULL AS INTEGER), TRY_CAST(regexp_extract(quantity_sold, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER)
  FROM outlet_sales
)
SELECT partner_id, product_code,
       CAST(sum(sent) AS BIGINT) AS units_dispatched,
       CAST(sum(sold) AS BIGINT) AS units_sold
FROM units
GROUP BY partner_id, product_code
