SELECT request_id,
    strftime(received_at - INTERVAL 1 DAY, '%Y%m%d') AS day_before,
    strftime(received_at + INTERVAL 1 MONTH - INTERVAL 14 DAY + INTERVAL 6 HOUR, '%Y-%m-%d %H:%M:%S') AS mixed,
    strftime(received_at - INTERVAL 1 MONTH - INTERVAL 1 MONTH, '%Y-%m-%d %H:%M:%S') AS two_months_back
FROM predict_requests
