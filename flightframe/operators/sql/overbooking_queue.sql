SELECT flight_id, id AS booking_id, row_number() OVER (PARTITION BY flight_id ORDER BY datetime, id) AS position
FROM booking WHERE seat_class = 'economy' AND row IS NULL AND letter IS NULL
