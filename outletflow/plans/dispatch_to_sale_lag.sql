-- Per outlet id and product code: first delivery date, first sales month and
-- whole months between them.
WITH sent AS (
  SELECT partner_id, coalesce(sku, partner_sku) AS product_code,
         min(CASE WHEN regexp_full_match(issue_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                  THEN CAST(try_strptime(issue_date, '%d/%m/%Y') AS DATE) END) AS first_dispatch_date
  FROM dispatch_lines
  GROUP BY 1, 2
),
sold AS (
  SELECT partner_id, coalesce(sku, partner_sku) AS product_code,
         min(make_date(year, list_position(['January', 'February', 'March', 'April', 'May', 'June',
                                            'July', 'August', 'September', 'October', 'November',
                                            'December'], month), 1)) AS first_sale_month
  FROM outlet_sales
  WHERE year IS NOT NULL
    AND month IN ('January', 'February', 'March', 'April', 'May', 'June', 'July', 'August',
                  'September', 'October', 'November', 'December')
  GROUP BY 1, 2
),
joined AS (
  SELECT coalesce(s.partner_id, d.partner_id) AS partner_id,
         coalesce(s.product_code, d.product_code) AS product_code,
         s.first_dispatch_date,
         d.first_sale_month
  FROM sent s
  FULL OUTER JOIN sold d
    ON s.partner_id IS NOT DISTINCT FROM d.partner_id
   AND s.product_code IS NOT DISTINCT FROM d.product_code
)
SELECT partner_id, product_code, first_dispatch_date, first_sale_month,
       CAST((year(first_sale_month) - year(first_dispatch_date)) * 12
            + month(first_sale_month) - month(first_dispatch_date) AS INTEGER) AS months_to_first_sale
FROM joined
WHERE first_dispatch_date IS NOT NULL OR first_sale_month IS NOT NULL
