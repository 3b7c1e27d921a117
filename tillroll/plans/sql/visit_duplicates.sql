-- Sets of two or more visits equal on all five recorded fields.
SELECT product_id, visit_date, line_size, employer_id, shop_id,
       COUNT(*)::BIGINT AS copies, MIN(id) AS first_id
FROM visits
WHERE product_id IS NOT NULL AND visit_date IS NOT NULL AND line_size IS NOT NULL
  AND employer_id IS NOT NULL AND shop_id IS NOT NULL
GROUP BY ALL
HAVING COUNT(*) >= 2
