-- Stock mart: every stock-take paired with every earlier delivery of it in its shop.
SELECT p.shop_id, p.product_name, p.revizion_date,
       SUM(p.count)::BIGINT AS total_count,
       ROUND_EVEN(SUM(CAST(p.price_sale_out AS DECIMAL(20,6)) * p.count), 0)::BIGINT AS total_value,
       ROUND_EVEN(CAST(MAX(d.price_sale_in) AS DECIMAL(20,6)), 0)::BIGINT AS nearest_price
FROM product p
JOIN product_deliv d
  ON d.product_id = p.id AND d.shop_id = p.shop_id AND d.delivery_day <= p.revizion_date
WHERE p.product_name IS NULL OR length(p.product_name) <= 50
GROUP BY p.shop_id, p.product_name, p.revizion_date
