-- Delivery note lines failing a basic check, one row per failed check.
WITH flagged AS (
  SELECT d.*,
         d.partner_id IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM outlets o WHERE o.partner_id = d.partner_id) AS unknown,
         CASE WHEN regexp_full_match(d.issue_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN try_strptime(d.issue_date, '%d/%m/%Y') END AS issued
  FROM dispatch_lines d
),
checks AS (
  SELECT partner_id, sku, partner_sku, total_quantity, issue_date, challan_no,
         [CASE WHEN partner_id IS NULL THEN 'no_outlet' END,
          CASE WHEN unknown THEN 'unknown_outlet' END,
          CASE WHEN sku IS NULL AND partner_sku IS NULL THEN 'no_code' END,
          CASE WHEN total_quantity IS NOT NULL AND TRY_CAST(regexp_extract(total_quantity, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER) IS NULL THEN 'bad_quantity' END,
          CASE WHEN issued IS NULL THEN 'bad_date' END] AS reasons
  FROM flagged
)
SELECT partner_id, sku, partner_sku, total_quantity, issue_date, challan_no, reason
FROM (SELECT *, unnest(reasons) AS reason FROM checks)
WHERE reason IS NOT NULL
