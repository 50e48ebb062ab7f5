-- Transfers for 2025: every giver's run of spare units against every receiver's
-- run of lacking ones, both in the order of outlet ids.
WITH moved AS (
  SELECT partner_id, coalesce(sku, partner_sku) AS product_code, NULL AS year, 1 AS sign, total_quantity AS quantity
  FROM dispatch_lines
  UNION ALL
  SELECT partner_id, coalesce(sku, partner_sku), year, -1, quantity_sold
  FROM outlet_sales
),
counted AS (
  SELECT *, coalesce(TRY_CAST(regexp_extract(quantity, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER), 0) AS units
  FROM moved
  WHERE partner_id IS NOT NULL AND product_code IS NOT NULL
),
balance AS (
  SELECT partner_id, product_code,
         greatest(sum(sign * units), 0) AS stock,
         greatest(coalesce(sum(units) FILTER (sign = -1 AND year = 2025), 0), 0) AS need
  FROM counted
  GROUP BY ALL
),
tags AS (
  SELECT partner_id, min(tag) AS partner_tag
  FROM (SELECT partner_id, regexp_replace(partner, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g') AS tag FROM outlets)
  WHERE tag <> ''
  GROUP BY partner_id
  HAVING count(DISTINCT tag) = 1
),
spare AS (
  SELECT partner_tag, product_code, partner_id, stock - need AS units,
         sum(stock - need) OVER (PARTITION BY partner_tag, product_code ORDER BY partner_id) AS upto
  FROM balance JOIN tags USING (partner_id)
  WHERE stock > need
),
lacking AS (
  SELECT partner_tag, product_code, partner_id, need - stock AS units,
         sum(need - stock) OVER (PARTITION BY partner_tag, product_code ORDER BY partner_id) AS upto
  FROM balance JOIN tags USING (partner_id)
  WHERE need > stock
)
SELECT s.partner_tag, s.product_code, s.partner_id AS from_partner_id, l.partner_id AS to_partner_id,
       CAST(least(s.upto, l.upto) - greatest(s.upto - s.units, l.upto - l.units) AS BIGINT) AS units_moved
FROM spare s
JOIN lacking l ON l.partner_tag = s.partner_tag AND l.product_code = s.product_code
             AND s.upto > l.upto - l.units AND l.upto > s.upto - s.units
