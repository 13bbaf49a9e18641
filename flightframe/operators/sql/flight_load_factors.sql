SELECT f.id AS flight_id, f.airline, p.tail_number,
       (SELECT count(*) FROM booking b WHERE b.flight_id = f.id) AS booked,
       CASE WHEN 2 * p.capacity_economy + p.capacity_first = 0 THEN NULL
            ELSE CAST((SELECT count(*) FROM booking b WHERE b.flight_id = f.id) AS DOUBLE)
                 / (2 * p.capacity_economy + p.capacity_first) * 100 END AS percentage
FROM flight f JOIN plane p ON p.tail_number = f.plane
