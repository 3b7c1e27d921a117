-- Spending per vendor and month, each delivery compared with the month's best price of its product.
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
), bought AS (
  SELECT d.vendor_id, date_trunc('month', d.delivery_day)::DATE AS delivery_month, c.product,
         d.price_sale_in::DECIMAL(18,6) AS price, d.count AS n
  FROM product_deliv d JOIN product p ON p.id = d.product_id JOIN catalog c ON c.product_name = p.product_name
  WHERE d.price_sale_in IS NOT NULL AND d.count IS NOT NULL
), compared AS (
  SELECT *, min(price) OVER (PARTITION BY product, delivery_month) AS best FROM bought
)
SELECT vendor_id, delivery_month, count(*) AS deliveries, sum(n)::BIGINT AS units,
       sum(price * n)::DOUBLE AS spend, sum((price - best) * n)::DOUBLE AS overspend
FROM compared GROUP BY ALL
