-- Per outlet id, product code and month: units delivered, units sold and the
-- running difference of the two.
WITH units AS (
  SELECT partner_id,
         coalesce(sku, partner_sku) AS product_code,
         CASE WHEN regexp_full_match(issue_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN year(try_strptime(issue_date, '%d/%m/%Y')) * 12
                   + month(try_strptime(issue_date, '%d/%m/%Y')) - 1 END AS period,
         TRY_CAST(regexp_extract(total_quantity, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER) AS delivered,
         CAST(NULL AS INTEGER) AS sold
  FROM dispatch_lines
  UNION ALL
  SELECT partner_id,
         coalesce(sku, partner_sku),
         year * 12 + list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July',
                                    'August', 'September', 'October', 'November', 'December'], month) - 1,
         CAST(NULL AS INTEGER),
         TRY_CAST(regexp_extract(quantity_sold, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER)
  FROM outlet_sales
),
monthly AS (
  SELECT partner_id, product_code, period,
         CAST(sum(delivered) AS BIGINT) AS units_delivered,
         CAST(sum(sold) AS BIGINT) AS units_sold
  FROM units
  WHERE period IS NOT NULL
  GROUP BY partner_id, product_code, period
)
SELECT partner_id,
       product_code,
       CAST(floor(period / 12) AS INTEGER) AS year,
       ['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September',
        'October', 'November', 'December'][period % 12 + 1] AS month,
       units_delivered,
       units_sold,
       CAST(sum(coalesce(units_delivered, 0) - coalesce(units_sold, 0))
            OVER (PARTITION BY partner_id, product_code ORDER BY period
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS on_hand
FROM monthly
