SELECT f.id AS flight_id, f.airline, p.tail_number,
       CAST(p.capacity_economy + p.capacity_economy + p.capacity_first AS BIGINT) AS capacity
FROM flight f FULL JOIN plane p ON f.plane = p.tail_number
