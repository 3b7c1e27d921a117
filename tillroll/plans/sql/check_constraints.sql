-- Violations of declared keys, required columns and text lengths in the base tables.
SELECT 'shops' AS table_name, 'primary_key' AS rule,
       COALESCE((SELECT SUM(c) FROM (SELECT COUNT(*) AS c FROM shops WHERE id IS NOT NULL
                 GROUP BY id HAVING COUNT(*) > 1)), 0)::BIGINT AS violations
UNION ALL SELECT 'shops', 'not_null', (SELECT COUNT(*) FROM shops WHERE id IS NULL)::BIGINT
UNION ALL SELECT 'shops', 'too_long', (SELECT COUNT(*) FROM shops WHERE length(market_name) > 50 OR length(city) > 50)::BIGINT
UNION ALL
SELECT 'employers' AS table_name, 'primary_key' AS rule,
       COALESCE((SELECT SUM(c) FROM (SELECT COUNT(*) AS c FROM employers WHERE id IS NOT NULL
                 GROUP BY id HAVING COUNT(*) > 1)), 0)::BIGINT AS violations
UNION ALL SELECT 'employers', 'not_null', (SELECT COUNT(*) FROM employers WHERE id IS NULL OR name IS NULL)::BIGINT
UNION ALL SELECT 'employers', 'too_long', (SELECT COUNT(*) FROM employers WHERE length(name) > 100 OR length(departament) > 50)::BIGINT
UNION ALL
SELECT 'product' AS table_name, 'primary_key' AS rule,
       COALESCE((SELECT SUM(c) FROM (SELECT COUNT(*) AS c FROM product WHERE id IS NOT NULL
                 GROUP BY id HAVING COUNT(*) > 1)), 0)::BIGINT AS violations
UNION ALL SELECT 'product', 'not_null', (SELECT COUNT(*) FROM product WHERE id IS NULL)::BIGINT
UNION ALL SELECT 'product', 'too_long', (SELECT COUNT(*) FROM product WHERE length(product_name) > 50)::BIGINT
UNION ALL
SELECT 'product_deliv' AS table_name, 'primary_key' AS rule,
       COALESCE((SELECT SUM(c) FROM (SELECT COUNT(*) AS c FROM product_deliv WHERE product_id IS NOT NULL AND vendor_id IS NOT NULL AND shop_id IS NOT NULL AND delivery_day IS NOT NULL
                 GROUP BY product_id, vendor_id, shop_id, delivery_day HAVING COUNT(*) > 1)), 0)::BIGINT AS violations
UNION ALL SELECT 'product_deliv', 'not_null', (SELECT COUNT(*) FROM product_deliv WHERE product_id IS NULL OR vendor_id IS NULL OR shop_id IS NULL OR delivery_day IS NULL)::BIGINT
UNION ALL SELECT 'product_deliv', 'too_long', (SELECT COUNT(*) FROM product_deliv WHERE FALSE)::BIGINT
UNION ALL
SELECT 'visits' AS table_name, 'primary_key' AS rule,
       COALESCE((SELECT SUM(c) FROM (SELECT COUNT(*) AS c FROM visits WHERE id IS NOT NULL
                 GROUP BY id HAVING COUNT(*) > 1)), 0)::BIGINT AS violations
UNION ALL SELECT 'visits', 'not_null', (SELECT COUNT(*) FROM visits WHERE id IS NULL)::BIGINT
UNION ALL SELECT 'visits', 'too_long', (SELECT COUNT(*) FROM visits WHERE FALSE)::BIGINT
