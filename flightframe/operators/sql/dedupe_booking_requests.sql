SELECT DISTINCT * FROM booking_requests
