-- Distinct products per stripped partner tag and sales month, and joined
-- line count.
SELECT regexp_replace(o.partner, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g') AS partner_tag,
       s.year,
       s.month,
       count(DISTINCT coalesce(s.sku, s.partner_sku)) AS distinct_skus,
       count(*) AS lines
FROM outlet_sales s
LEFT JOIN outlets o ON s.partner_id = o.partner_id
GROUP BY 1, 2, 3
