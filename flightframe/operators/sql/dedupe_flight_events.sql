SELECT DISTINCT 'departure' AS event, flight_id, datetime, recorded_at FROM departure
UNION ALL
SELECT DISTINCT 'arrival' AS event, flight_id, datetime, recorded_at FROM arrival
