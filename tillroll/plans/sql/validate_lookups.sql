-- Status of each distinct lookup request, first problem found.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM lookup_requests),
d AS (
  SELECT request_id, products_text, start_date, end_date,
         CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN TRY_STRPTIME(start_date, '%Y-%m-%d')::DATE END AS s,
         CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN TRY_STRPTIME(end_date, '%Y-%m-%d')::DATE END AS e
  FROM r)
SELECT request_id,
       CASE WHEN products_text IS NULL OR start_date IS NULL OR end_date IS NULL THEN 'missing_field'
            WHEN s IS NULL OR e IS NULL THEN 'bad_date'
            WHEN s > e THEN 'start_after_end'
            ELSE 'valid' END AS status
FROM d
