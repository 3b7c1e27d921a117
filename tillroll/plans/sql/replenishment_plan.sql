-- Orders on 2024-06-30 for 14 days, from correlated sums over each item's stock-takes and deliveries.
WITH catalog AS (
  WITH tidy AS (
    SELECT product_name,
           trim(regexp_replace(nfc_normalize(product_name), '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS t
    FROM product WHERE product_name IS NOT NULL
  ), votes AS (
    SELECT replace(lower(t), 'ё', 'е') AS k, t, count(*) AS n FROM tidy WHERE t <> '' GROUP BY ALL
  ), best AS (
    SELECT k, t FROM votes QUALIFY row_number() OVER (PARTITION BY k ORDER BY n DESC, t) = 1
  )
  SELECT product_name, best.t AS product, count(*) AS stock_takes
  FROM tidy JOIN best ON replace(lower(tidy.t), 'ё', 'е') = best.k
  GROUP BY ALL
), takes AS (
  SELECT p.shop_id, c.product, p.revizion_date AS d, sum(p.count)::BIGINT AS n
  FROM product p JOIN catalog c USING (product_name)
  WHERE p.shop_id IS NOT NULL AND p.count IS NOT NULL AND p.revizion_date <= DATE '2024-06-30'
  GROUP BY ALL
), items AS (
  SELECT shop_id, product, min(d) AS f, max(d) AS l, arg_min(n, d) AS nf, arg_max(n, d) AS nl FROM takes GROUP BY ALL
), arrived AS (
  SELECT p.shop_id, c.product, v.delivery_day AS d, coalesce(v.count, 0) AS n
  FROM product_deliv v JOIN product p ON p.id = v.product_id AND p.shop_id = v.shop_id JOIN catalog c USING (product_name)
), sums AS (
  SELECT i.shop_id, i.product, f, l, nf, nl,
         coalesce(sum(a.n) FILTER (WHERE a.d >= f AND a.d < l), 0)::BIGINT AS between_takes,
         coalesce(sum(a.n) FILTER (WHERE a.d >= l AND a.d <= DATE '2024-06-30'), 0)::BIGINT AS since
  FROM items i LEFT JOIN arrived a ON a.shop_id = i.shop_id AND a.product = i.product
  GROUP BY ALL
)
SELECT shop_id, product, l AS last_day, nl + since AS stock,
       CASE WHEN f < l THEN greatest(nf + between_takes - nl, 0) / (l - f)::DOUBLE END AS daily_use,
       CASE WHEN f < l THEN greatest((14 * greatest(nf + between_takes - nl, 0) + (l - f) - 1) // (l - f) - nl - since, 0) END AS order_qty
FROM sums
