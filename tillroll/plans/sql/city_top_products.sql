-- The ten most visited products of each city and month, by counting the products ahead of each.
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
), cities AS (
  SELECT id, regexp_replace(trim(regexp_replace(lower(nfc_normalize(city)), '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '^г\. *', '') AS city
  FROM shops
), monthly AS (
  SELECT s.city, date_trunc('month', v.visit_date)::DATE AS visit_month, c.product, count(*) AS visits
  FROM visits v JOIN cities s ON s.id = v.shop_id JOIN product p ON p.id = v.product_id JOIN catalog c USING (product_name)
  WHERE s.city <> '' AND v.visit_date IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT m.*, 1 + (SELECT count(*) FROM monthly o WHERE o.city = m.city AND o.visit_month = m.visit_month AND o.visits > m.visits) AS place
  FROM monthly m
)
SELECT r.city, r.visit_month, r.product, r.visits, r.place AS rank, b.place AS prev_rank
FROM ranked r LEFT JOIN ranked b ON b.city = r.city AND b.product = r.product AND b.visit_month = r.visit_month - INTERVAL 1 MONTH
WHERE r.place <= 10
