SELECT f.id AS flight_id, f.s_dep,
       (SELECT count(*) FROM booking o
        WHERE o.flight_id = b.flight_id AND o.seat_class = 'economy' AND o.row IS NULL AND o.letter IS NULL
          AND (o.datetime < b.datetime OR o.datetime = b.datetime AND o.id <= b.id)) AS position,
       b.id AS booking_id, b.pass_id,
       greatest(0, p.capacity_business - n.business) AS free_business,
       greatest(0, p.capacity_first - n.first) AS free_first
FROM booking b JOIN flight f ON f.id = b.flight_id JOIN plane p ON p.tail_number = f.plane
JOIN (SELECT flight_id, count(*) FILTER (seat_class = 'economy') AS economy,
             count(*) FILTER (seat_class = 'business') AS business,
             count(*) FILTER (seat_class = 'first') AS first,
             count(*) FILTER (seat_class = 'economy' AND row IS NULL AND letter IS NULL) AS waiting
      FROM booking GROUP BY flight_id) n ON n.flight_id = f.id
WHERE b.seat_class = 'economy' AND b.row IS NULL AND b.letter IS NULL
  AND f.id NOT IN (SELECT flight_id FROM departure WHERE flight_id IS NOT NULL)
  AND p.capacity_economy - n.economy < n.waiting
