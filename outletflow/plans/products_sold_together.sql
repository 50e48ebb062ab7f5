-- Pairs of product codes that at least 1% of all baskets (an outlet's month) hold.
WITH held AS (
  SELECT DISTINCT partner_id, year, month, coalesce(sku, partner_sku) AS code
  FROM outlet_sales
  WHERE partner_id IS NOT NULL AND year IS NOT NULL AND coalesce(sku, partner_sku) IS NOT NULL
    AND month IN ('January', 'February', 'March', 'April', 'May', 'June', 'July', 'August',
                  'September', 'October', 'November', 'December')
),
total AS (SELECT count(*) AS baskets FROM (SELECT DISTINCT partner_id, year, month FROM held)),
single AS (SELECT code, count(*) AS n FROM held GROUP BY code),
pairs AS (
  SELECT a.code AS product_a, b.code AS product_b, count(*) AS baskets_together
  FROM held a JOIN held b USING (partner_id, year, month)
  WHERE a.code < b.code
  GROUP BY ALL
)
SELECT p.product_a, p.product_b, p.baskets_together,
       p.baskets_together * t.baskets / a.n / b.n AS lift
FROM pairs p, total t, single a, single b
WHERE a.code = p.product_a AND b.code = p.product_b AND p.baskets_together >= 0.01 * t.baskets
