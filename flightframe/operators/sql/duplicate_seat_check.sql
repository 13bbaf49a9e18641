SELECT flight_id, row, letter, count(*) AS bookings FROM booking
WHERE row IS NOT NULL AND letter IS NOT NULL
GROUP BY flight_id, row, letter HAVING count(*) > 1
