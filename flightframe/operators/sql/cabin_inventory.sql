WITH kf AS (SELECT f.id AS flight_id, p.* FROM flight f JOIN plane p ON p.tail_number = f.plane),
cabins AS (
  SELECT flight_id, 'economy' AS seat_class, capacity_economy AS capacity FROM kf
  UNION ALL SELECT flight_id, 'business', capacity_business FROM kf
  UNION ALL SELECT flight_id, 'first', capacity_first FROM kf)
SELECT c.flight_id, c.seat_class, c.capacity, count(b.id) AS booked,
       c.capacity - count(b.id) AS available, max(b.row) AS max_row
FROM cabins c LEFT JOIN booking b ON b.flight_id = c.flight_id AND b.seat_class = c.seat_class
GROUP BY c.flight_id, c.seat_class, c.capacity
