SELECT if(accepted, 'ok', 'error') AS status, count(*) AS n FROM validate_requests GROUP BY ALL
