-- Stock-mart keys where the warehouse's mart and the corrected mart disagree.
WITH pairs AS (
  SELECT p.id, p.shop_id, p.product_name, p.revizion_date, p.count, p.price_sale_out,
         d.delivery_day, d.price_sale_in
  FROM product p
  JOIN product_deliv d
    ON d.product_id = p.id AND d.shop_id = p.shop_id AND d.delivery_day <= p.revizion_date
  WHERE p.product_name IS NULL OR length(p.product_name) <= 50
), ref AS (
  SELECT shop_id, product_name, revizion_date,
         SUM(count)::BIGINT AS total_count,
         ROUND_EVEN(SUM(CAST(price_sale_out AS DECIMAL(20,6)) * count), 0)::BIGINT AS total_value,
         ROUND_EVEN(CAST(MAX(price_sale_in) AS DECIMAL(20,6)), 0)::BIGINT AS nearest_price,
         ROUND_EVEN(CAST(arg_max(price_sale_in, (delivery_day, price_sale_in))
                         FILTER (WHERE price_sale_in IS NOT NULL) AS DECIMAL(20,6)), 0)::BIGINT AS nearest_price_corrected
  FROM pairs GROUP BY ALL
), takes AS (
  SELECT DISTINCT id, shop_id, product_name, revizion_date, count, price_sale_out FROM pairs
), cor AS (
  SELECT shop_id, product_name, revizion_date,
         SUM(count)::BIGINT AS total_count_corrected,
         ROUND_EVEN(SUM(CAST(price_sale_out AS DECIMAL(20,6)) * count), 0)::BIGINT AS total_value_corrected
  FROM takes GROUP BY ALL
)
SELECT r.shop_id, r.product_name, r.revizion_date, r.total_count, c.total_count_corrected,
       r.total_value, c.total_value_corrected, r.nearest_price, r.nearest_price_corrected
FROM ref r JOIN cor c
  ON r.shop_id = c.shop_id AND r.product_name IS NOT DISTINCT FROM c.product_name
 AND r.revizion_date = c.revizion_date
WHERE r.total_count IS DISTINCT FROM c.total_count_corrected
   OR r.total_value IS DISTINCT FROM c.total_value_corrected
   OR r.nearest_price IS DISTINCT FROM r.nearest_price_corrected
