-- Distinct products and units sent to each outlet listing.
WITH lines AS (
  SELECT *,
         coalesce(sku, partner_sku) AS code,
         TRY_CAST(regexp_extract(total_quantity, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER) AS q
  FROM dispatch_lines
)
SELECT l.partner_id AS id,
       o.partner_name_location AS name,
       o.location,
       o.partner,
       count(DISTINCT l.code) AS sku_unique_count,
       CAST(sum(l.q) AS BIGINT) AS total_quantity
FROM lines l
LEFT JOIN outlets o ON l.partner_id = o.partner_id
GROUP BY l.partner_id, o.partner_name_location, o.location, o.partner
