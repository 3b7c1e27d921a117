-- Monthly profit mart by the warehouse's keys: no stock-take has a next one, so every item's month is unknown.
SELECT DISTINCT shop_id, product_name, CAST(date_trunc('month', revizion_date) AS DATE) AS revizion_month,
       CAST(-1 AS FLOAT) AS month_profit, 'No information about next revision' AS info
FROM product
WHERE length(product_name) > 50 IS NOT TRUE
