-- Stock-takes with no delivery of them in their shop on or before the stock-take.
SELECT p.id, p.shop_id, p.product_name, p.revizion_date
FROM product p
WHERE NOT EXISTS (
  SELECT 1 FROM product_deliv d
  WHERE d.product_id = p.id AND d.shop_id = p.shop_id AND d.delivery_day <= p.revizion_date)
