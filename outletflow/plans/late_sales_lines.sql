-- Sales lines loaded more than 31 whole days after their month closed.
WITH ends AS (
  SELECT *,
         make_timestamp(
           year + CASE WHEN month = 'December' THEN 1 ELSE 0 END,
           CASE WHEN month = 'December' THEN 1 ELSE list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October', 'November', 'December'], month) + 1 END,
           1, 0, 0, 0) AS month_end
  FROM outlet_sales
  WHERE year IS NOT NULL AND month IN ('January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October', 'November', 'December')
)
SELECT partner_id, sku, partner_sku, year, month, quantity_sold, total_value, loaded_at,
       CAST(floor((epoch_us(loaded_at) - epoch_us(month_end)) / 86400000000.0) AS BIGINT) AS days_late
FROM ends
WHERE floor((epoch_us(loaded_at) - epoch_us(month_end)) / 86400000000.0) > 31
