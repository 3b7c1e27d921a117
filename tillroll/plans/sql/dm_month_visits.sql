-- Monthly visits per shop, with guest staff and the month before.
WITH monthly AS (
  SELECT v.shop_id, CAST(date_trunc('month', v.visit_date) AS DATE) AS visit_month, count(*) AS visits,
         count(DISTINCT v.employer_id) AS staff, count(*) FILTER (e.shop_id <> v.shop_id) AS guest_visits,
         avg(v.line_size) AS mean_line_size
  FROM visits v LEFT JOIN employers e ON e.id = v.employer_id
  WHERE v.shop_id IS NOT NULL AND v.visit_date IS NOT NULL
  GROUP BY ALL
)
SELECT m.*, coalesce(p.visits, 0) AS prev_visits
FROM monthly m LEFT JOIN monthly p ON p.shop_id = m.shop_id AND p.visit_month = m.visit_month - INTERVAL 1 MONTH
