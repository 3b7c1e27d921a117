-- Next stock-take of the same shop and product name: date (2099-01-01 if none) and count.
SELECT id, shop_id, product_name, revizion_date,
       CASE WHEN LEAD(id) OVER w IS NULL THEN DATE '2099-01-01'
            ELSE LEAD(revizion_date) OVER w END AS next_revizion_date,
       LEAD(count) OVER w AS next_revizion_count
FROM product
WINDOW w AS (PARTITION BY shop_id, product_name ORDER BY revizion_date ASC NULLS LAST, id)
