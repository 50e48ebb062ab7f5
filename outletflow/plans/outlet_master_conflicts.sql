-- Outlet ids listed with more than one distinct set of attributes.
SELECT partner_id, count(*) AS versions
FROM (SELECT DISTINCT partner_id, partner_name_location, location, partner
      FROM outlets WHERE partner_id IS NOT NULL)
GROUP BY partner_id
HAVING count(*) > 1
