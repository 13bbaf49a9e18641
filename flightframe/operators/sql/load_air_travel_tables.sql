SELECT 'airline' AS table_name, count(*) AS row_count FROM airline
UNION ALL SELECT 'airport', count(*) FROM airport
UNION ALL SELECT 'plane', count(*) FROM plane
UNION ALL SELECT 'passenger', count(*) FROM passenger
UNION ALL SELECT 'flight', count(*) FROM flight
UNION ALL SELECT 'departure', count(*) FROM departure
UNION ALL SELECT 'arrival', count(*) FROM arrival
UNION ALL SELECT 'price', count(*) FROM price
UNION ALL SELECT 'booking', count(*) FROM booking
UNION ALL SELECT 'booking_requests', count(*) FROM booking_requests
