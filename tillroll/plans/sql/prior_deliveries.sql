-- Every stock-take with each delivery of it in its shop on or before the stock-take.
SELECT p.id, p.shop_id, p.product_name, p.revizion_date, p.count, p.price_sale_out,
       d.vendor_id, d.delivery_day, d.price_sale_in, d.count AS deliv_count
FROM product p
JOIN product_deliv d
  ON d.product_id = p.id AND d.shop_id = p.shop_id AND d.delivery_day <= p.revizion_date
