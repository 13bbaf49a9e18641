WITH x AS (
  SELECT b.id AS booking_id, b.seat_class, p.capacity_first AS cf, p.capacity_business AS cbz,
         CASE b.seat_class WHEN 'economy' THEN p.capacity_economy WHEN 'business' THEN p.capacity_business
                           WHEN 'first' THEN p.capacity_first END AS cap,
         row_number() OVER (PARTITION BY b.flight_id, b.seat_class ORDER BY b.datetime, b.id) - 1 AS position
  FROM booking b JOIN flight f ON f.id = b.flight_id JOIN plane p ON p.tail_number = f.plane)
SELECT booking_id, position,
       CASE WHEN position < cap THEN CAST(CASE seat_class WHEN 'first' THEN 1
            WHEN 'business' THEN 1 + (cf + 5) // 6 ELSE 1 + (cf + 5) // 6 + (cbz + 5) // 6 END
            + position // 6 AS INTEGER) END AS row,
       CASE WHEN position < cap THEN substr('ABCDEF', CAST(position % 6 AS INTEGER) + 1, 1) END AS letter
FROM x
