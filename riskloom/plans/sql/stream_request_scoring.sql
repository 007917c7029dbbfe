SELECT request_id, if(accepted, 'ok', 'error') AS status, * EXCLUDE (request_id, accepted)
FROM validate_requests LEFT JOIN score_request_batch USING (request_id)
