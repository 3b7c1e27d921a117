-- Deliveries that enter no stock-take, with the reason.
SELECT d.product_id, d.vendor_id, d.shop_id, d.delivery_day,
       CASE WHEN p.id IS NULL THEN 'unknown_product'
            WHEN p.shop_id IS NULL OR p.shop_id <> d.shop_id THEN 'other_shop'
            ELSE 'after_stock_take' END AS reason
FROM product_deliv d
LEFT JOIN product p ON p.id = d.product_id
WHERE p.id IS NULL OR p.shop_id IS NULL OR p.shop_id <> d.shop_id
   OR p.revizion_date IS NULL OR d.delivery_day > p.revizion_date
