SELECT 'passenger' AS table_name, 'duplicate_id' AS check_name,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM passenger GROUP BY id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'flight', 'null_plane', (SELECT count(*) FROM flight WHERE plane IS NULL)
UNION ALL SELECT 'flight', 'unknown_plane',
       (SELECT count(*) FROM flight WHERE plane IS NOT NULL AND plane NOT IN (SELECT tail_number FROM plane))
UNION ALL SELECT 'flight', 'unknown_airport',
       (SELECT count(*) FROM flight WHERE outbound NOT IN (SELECT code FROM airport)
                                      OR inbound NOT IN (SELECT code FROM airport))
UNION ALL SELECT 'flight', 'arrives_before_departs', (SELECT count(*) FROM flight WHERE s_arv < s_dep)
UNION ALL SELECT 'booking', 'unknown_flight',
       (SELECT count(*) FROM booking WHERE flight_id NOT IN (SELECT id FROM flight))
UNION ALL SELECT 'booking', 'unknown_passenger',
       (SELECT count(*) FROM booking WHERE pass_id NOT IN (SELECT id FROM passenger))
UNION ALL SELECT 'booking', 'bad_class',
       (SELECT count(*) FROM booking WHERE seat_class IS NULL OR seat_class NOT IN ('economy', 'business', 'first'))
UNION ALL SELECT 'booking', 'half_seat',
       (SELECT count(*) FROM booking WHERE (row IS NULL) <> (letter IS NULL))
UNION ALL SELECT 'booking', 'seatless_premium',
       (SELECT count(*) FROM booking WHERE row IS NULL AND letter IS NULL
                                       AND (seat_class IS NULL OR seat_class <> 'economy'))
UNION ALL SELECT 'price', 'unknown_flight',
       (SELECT count(*) FROM price WHERE flight_id NOT IN (SELECT id FROM flight))
UNION ALL SELECT 'arrival', 'no_departure',
       (SELECT count(*) FROM arrival WHERE flight_id NOT IN (SELECT flight_id FROM departure))
UNION ALL SELECT 'departure', 'repeated_row',
       (SELECT count(*) FROM departure) - (SELECT count(*) FROM (SELECT DISTINCT * FROM departure))
UNION ALL SELECT 'arrival', 'repeated_row',
       (SELECT count(*) FROM arrival) - (SELECT count(*) FROM (SELECT DISTINCT * FROM arrival))
UNION ALL SELECT 'booking_requests', 'repeated_row',
       (SELECT count(*) FROM booking_requests) - (SELECT count(*) FROM (SELECT DISTINCT * FROM booking_requests))
