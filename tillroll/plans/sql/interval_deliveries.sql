-- Each stock-take left-paired with deliveries from it to its next stock-take, both included.
WITH n AS (
  SELECT id, shop_id, product_name, revizion_date, count, price_sale_out,
         CASE WHEN LEAD(id) OVER w IS NULL THEN DATE '2099-01-01'
              ELSE LEAD(revizion_date) OVER w END AS next_date,
         LEAD(count) OVER w AS next_count
  FROM product
  WINDOW w AS (PARTITION BY shop_id, product_name ORDER BY revizion_date ASC NULLS LAST, id)
)
SELECT n.id, n.shop_id, n.product_name, n.revizion_date,
       date_trunc('month', n.revizion_date)::DATE AS revizion_month,
       d.vendor_id, d.delivery_day,
       COALESCE(d.count, 0)::BIGINT AS after_deliv_count,
       CASE WHEN n.next_count IS NULL THEN -1.0
            ELSE (n.count + COALESCE(d.count, 0) - n.next_count) * n.price_sale_out END AS total_profit
FROM n
LEFT JOIN product_deliv d
  ON d.product_id = n.id AND d.shop_id = n.shop_id
 AND d.delivery_day BETWEEN n.revizion_date AND n.next_date
