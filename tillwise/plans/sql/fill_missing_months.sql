-- with: name_series
SELECT product_name, sale_month, units FROM name_series
