SELECT DISTINCT request_id, requested_at, TIMESTAMP '2025-07-01' AS as_of,
       (as_of::DATE - requested_at::DATE)::INT AS days_waiting
FROM delete_requests
