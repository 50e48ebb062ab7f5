-- Every sales line, unchanged.
SELECT * FROM outlet_sales
