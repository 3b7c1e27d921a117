-- Live pool rows per checked day after one fill and one draw: every distinct
-- employee crossed with up to 500 sampled products and 500 sampled shops,
-- less up to 3 rows drawn per employee; the following day has no rows and
-- must be refilled.
WITH e AS (SELECT COUNT(DISTINCT id) AS n FROM employers),
     p AS (SELECT LEAST(500, COUNT(*)) AS n FROM product),
     s AS (SELECT LEAST(500, COUNT(*)) AS n FROM shops),
     d AS (SELECT e.n * p.n * s.n - e.n * LEAST(3, p.n * s.n) AS left_rows FROM e, p, s)
SELECT DATE '2025-01-01' AS day, CAST(left_rows AS BIGINT) AS pool_rows, left_rows = 0 AS refill FROM d
UNION ALL
SELECT DATE '2025-01-02', CAST(0 AS BIGINT), TRUE
