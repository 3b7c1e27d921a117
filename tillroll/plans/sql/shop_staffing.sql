-- Size class, staff and planned figures of every shop.
WITH classes(size_name, least, planned_staff, base_cost) AS (
  VALUES ('Ларек', 0, 1, 15000), ('Минимаркет', 50, 5, 20000), ('Магазин у дома', 250, 10, 22000),
         ('Супермаркет', 1000, 40, 30000), ('Гипермаркет', 3000, 100, 45000)
), sized AS (
  SELECT id, (SELECT max(least) FROM classes WHERE least <= square AND NOT isnan(square)) AS least FROM shops
)
SELECT s.id AS shop_id, c.size_name, (SELECT count(*) FROM employers e WHERE e.shop_id = s.id) AS staff, c.planned_staff,
       (SELECT avg(salary) FROM employers e WHERE e.shop_id = s.id) AS mean_salary, CAST(c.base_cost AS DECIMAL(19, 2)) AS base_cost
FROM sized s LEFT JOIN classes c USING (least)
