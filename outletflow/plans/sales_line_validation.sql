-- Sales lines failing a basic check, one row per failed check.
WITH flagged AS (
  SELECT s.*,
         s.partner_id IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM outlets o WHERE o.partner_id = s.partner_id) AS unknown
  FROM outlet_sales s
),
checks AS (
  SELECT partner_id, sku, partner_sku, year, month, quantity_sold, total_value, loaded_at,
         [CASE WHEN partner_id IS NULL THEN 'no_outlet' END,
          CASE WHEN unknown THEN 'unknown_outlet' END,
          CASE WHEN year IS NULL THEN 'no_year' END,
          CASE WHEN month IS NULL OR month NOT IN ('January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October', 'November', 'December') THEN 'bad_month' END,
          CASE WHEN sku IS NULL AND partner_sku IS NULL THEN 'no_code' END,
          CASE WHEN quantity_sold IS NOT NULL AND TRY_CAST(regexp_extract(quantity_sold, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER) IS NULL THEN 'bad_quantity' END,
          CASE WHEN total_value IS NOT NULL AND TRY_CAST(regexp_extract(total_value, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER) IS NULL THEN 'bad_value' END] AS reasons
  FROM flagged
)
SELECT partner_id, sku, partner_sku, year, month, quantity_sold, total_value, loaded_at, reason
FROM (SELECT *, unnest(reasons) AS reason FROM checks)
WHERE reason IS NOT NULL
