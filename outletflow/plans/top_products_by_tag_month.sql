-- The ten best-selling product codes of each stripped partner tag and sales
-- month by value; ties go to the smaller code.
WITH lines AS (
  SELECT *,
         coalesce(sku, partner_sku) AS code,
         TRY_CAST(regexp_extract(quantity_sold, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER) AS q,
         TRY_CAST(regexp_extract(total_value, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER) AS v
  FROM outlet_sales
  WHERE coalesce(sku, partner_sku) IS NOT NULL
),
per_code AS (
  SELECT regexp_replace(o.partner, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g') AS partner_tag,
         l.year, l.month, l.code,
         CAST(sum(l.q) AS BIGINT) AS total_quantity,
         CAST(sum(l.v) AS BIGINT) AS total_value
  FROM lines l
  LEFT JOIN outlets o ON l.partner_id = o.partner_id
  GROUP BY 1, 2, 3, 4
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY partner_tag, year, month
                            ORDER BY total_value DESC NULLS LAST, code ASC) AS rank
  FROM per_code
)
SELECT partner_tag, year, month, rank, code, total_quantity, total_value
FROM ranked
WHERE rank <= 10
