SELECT DISTINCT request_id, make_timestamp(epoch_us(submitted_at))::DATE AS request_date FROM score_requests
