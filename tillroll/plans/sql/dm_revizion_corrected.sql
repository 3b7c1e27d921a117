-- Stock mart counting each paired stock-take once, priced by its latest earlier delivery.
WITH pairs AS (
  SELECT p.id, p.shop_id, p.product_name, p.revizion_date, p.count, p.price_sale_out,
         d.delivery_day, d.price_sale_in
  FROM product p
  JOIN product_deliv d
    ON d.product_id = p.id AND d.shop_id = p.shop_id AND d.delivery_day <= p.revizion_date
  WHERE p.product_name IS NULL OR length(p.product_name) <= 50
), takes AS (
  SELECT DISTINCT id, shop_id, product_name, revizion_date, count, price_sale_out FROM pairs
), latest AS (
  SELECT shop_id, product_name, revizion_date,
         arg_max(price_sale_in, (delivery_day, price_sale_in)) AS price
  FROM pairs WHERE price_sale_in IS NOT NULL
  GROUP BY ALL
), sums AS (
  SELECT shop_id, product_name, revizion_date,
         SUM(count)::BIGINT AS total_count,
         ROUND_EVEN(SUM(CAST(price_sale_out AS DECIMAL(20,6)) * count), 0)::BIGINT AS total_value
  FROM takes GROUP BY ALL
)
SELECT s.shop_id, s.product_name, s.revizion_date, s.total_count, s.total_value,
       ROUND_EVEN(CAST(l.price AS DECIMAL(20,6)), 0)::BIGINT AS nearest_price
FROM sums s
LEFT JOIN latest l
  ON s.shop_id = l.shop_id AND s.product_name IS NOT DISTINCT FROM l.product_name
 AND s.revizion_date = l.revizion_date
