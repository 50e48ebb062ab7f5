-- Product codes ranked by value, in classes by the share that codes before them carry.
WITH codes AS (
  SELECT coalesce(sku, partner_sku) AS product_code,
         CAST(coalesce(sum(TRY_CAST(regexp_extract(total_value, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER)), 0) AS BIGINT) AS total_value
  FROM outlet_sales
  WHERE coalesce(sku, partner_sku) IS NOT NULL
  GROUP BY 1
),
ranked AS (
  SELECT *,
         row_number() OVER best AS value_rank,
         coalesce(sum(greatest(total_value, 0)) OVER (best ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier,
         sum(greatest(total_value, 0)) OVER () AS everything
  FROM codes
  WINDOW best AS (ORDER BY total_value DESC, product_code)
)
SELECT product_code, total_value, value_rank,
       CASE WHEN earlier * 100 < everything * 80 THEN 'A'
            WHEN earlier * 100 < everything * 95 THEN 'B' ELSE 'C' END AS value_class
FROM ranked
