SELECT DISTINCT r.request_id,
       CAST(CASE r.seat_class WHEN 'economy' THEN p.economy WHEN 'business' THEN p.business
                              WHEN 'first' THEN p.first END AS INTEGER) AS price
FROM booking_requests r JOIN price p ON p.flight_id = r.flight_id
WHERE r.seat_class IN ('economy', 'business', 'first')
