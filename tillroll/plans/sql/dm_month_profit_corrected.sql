-- Monthly profit over closed intervals between consecutive revisions of an item.
WITH kept AS (
  SELECT * FROM product
  WHERE shop_id IS NOT NULL AND product_name IS NOT NULL AND revizion_date IS NOT NULL
    AND length(product_name) <= 50
), rev AS (
  SELECT shop_id, product_name, revizion_date, SUM(count) AS count, MAX(price_sale_out) AS price
  FROM kept GROUP BY ALL
), nx AS (
  SELECT *, LEAD(revizion_date) OVER w AS next_date, LEAD(count) OVER w AS next_count
  FROM rev WINDOW w AS (PARTITION BY shop_id, product_name ORDER BY revizion_date)
), owned AS (
  SELECT k.shop_id, k.product_name, d.delivery_day, d.count AS dcount
  FROM product_deliv d JOIN kept k ON k.id = d.product_id AND k.shop_id = d.shop_id
), delivered AS (
  SELECT nx.shop_id, nx.product_name, nx.revizion_date, SUM(COALESCE(o.dcount, 0)) AS delivered
  FROM nx JOIN owned o
    ON o.shop_id = nx.shop_id AND o.product_name = nx.product_name
   AND o.delivery_day >= nx.revizion_date AND o.delivery_day < nx.next_date
  GROUP BY ALL
), prof AS (
  SELECT nx.shop_id, nx.product_name, date_trunc('month', nx.revizion_date)::DATE AS revizion_month,
         nx.next_date IS NOT NULL AS closed,
         CASE WHEN nx.next_date IS NOT NULL THEN
           (nx.count + COALESCE(dl.delivered, 0) - nx.next_count) * CAST(nx.price AS DECIMAL(20,6)) END AS profit
  FROM nx LEFT JOIN delivered dl
    ON dl.shop_id = nx.shop_id AND dl.product_name = nx.product_name AND dl.revizion_date = nx.revizion_date
)
SELECT shop_id, product_name, revizion_month, CAST(SUM(profit) AS FLOAT) AS month_profit,
       CASE WHEN bool_and(closed) THEN 'Ok' ELSE 'No information about next revision' END AS info
FROM prof GROUP BY ALL
