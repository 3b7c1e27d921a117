-- Every stock-take meets all lots of its item up to that day, the newest first.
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
  SELECT p.shop_id, c.product, p.revizion_date AS d, sum(p.count)::BIGINT AS units
  FROM product p JOIN catalog c USING (product_name)
  WHERE p.shop_id IS NOT NULL AND p.count IS NOT NULL AND p.revizion_date IS NOT NULL
  GROUP BY ALL
), lots AS (
  SELECT p.shop_id, c.product, v.delivery_day AS day, sum(v.count)::BIGINT AS n, sum(v.price_sale_in * v.count) / sum(v.count) AS price
  FROM product_deliv v JOIN product p ON p.id = v.product_id AND p.shop_id = v.shop_id JOIN catalog c USING (product_name)
  WHERE v.price_sale_in IS NOT NULL AND v.count >= 1
  GROUP BY ALL
), used AS (
  SELECT t.*, l.price, greatest(least(l.n, t.units - coalesce(sum(l.n) OVER (
           PARTITION BY t.shop_id, t.product, t.d ORDER BY l.day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)), 0) AS taken
  FROM takes t LEFT JOIN lots l ON l.shop_id = t.shop_id AND l.product = t.product AND l.day <= t.d
)
SELECT shop_id, product, d AS revizion_date, units,
       coalesce(sum(taken) FILTER (WHERE price IS NOT NULL), 0)::BIGINT AS costed_units,
       coalesce(sum(taken * price), 0)::DOUBLE AS cost
FROM used GROUP BY ALL
