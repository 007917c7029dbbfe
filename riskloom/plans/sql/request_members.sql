-- The members of each request whose body is a JSON object; of a repeated name, the last.
WITH objects AS (
    SELECT DISTINCT request_id, body FROM score_requests WHERE if(json_valid(body), json_type(body) = 'OBJECT', false)
)
SELECT request_id, member.key AS field, member.type AS type, member.value ->> '$' AS text,
    if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(text AS DOUBLE), NULL) AS number
FROM objects, json_each(body) AS member
QUALIFY row_number() OVER (PARTITION BY request_id, field ORDER BY member.id DESC) = 1
