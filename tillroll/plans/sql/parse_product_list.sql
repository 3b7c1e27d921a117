-- Name tokens of each request's product list.
SELECT DISTINCT ON (request_id) request_id,
       string_split(translate(products_text, '.!?''" ', ''), ',') AS tokens
FROM lookup_requests
WHERE products_text IS NOT NULL
