-- Every spelling with the product's most frequent tidy form.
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
