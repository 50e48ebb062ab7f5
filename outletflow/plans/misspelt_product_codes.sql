-- Codes of sales lines that the catalog lacks, with the catalog codes at most one edit away.
WITH codes AS (
  SELECT code, count(*) AS lines
  FROM (SELECT unnest(list_distinct([sku, partner_sku])) AS code FROM outlet_sales)
  WHERE code IS NOT NULL AND code NOT IN (SELECT sku FROM product_catalog WHERE sku IS NOT NULL)
  GROUP BY code
),
plain AS (
  SELECT code, lines, translate(regexp_replace(code, '^\s+|\s+$', '', 'g'),
                                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM codes
),
listed AS (
  SELECT DISTINCT sku, translate(regexp_replace(sku, '^\s+|\s+$', '', 'g'),
                                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM product_catalog
  WHERE sku IS NOT NULL
)
SELECT p.code AS product_code, l.sku AS likely_sku,
       CAST(levenshtein(p.text, l.text) AS INTEGER) AS edits, p.lines
FROM plain p
JOIN listed l ON abs(length(p.text) - length(l.text)) <= 1 AND levenshtein(p.text, l.text) <= 1
