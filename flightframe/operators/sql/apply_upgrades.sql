WITH s AS (
  SELECT f.id AS flight_id, p.capacity_economy AS ce, p.capacity_business AS cbz, p.capacity_first AS cf,
         (SELECT count(*) FROM booking b WHERE b.flight_id = f.id) AS bookings,
         (SELECT count(*) FROM booking b WHERE b.flight_id = f.id AND b.seat_class = 'economy'
            AND b.row IS NULL AND b.letter IS NULL) AS waiting,
         (SELECT count(*) FROM booking b WHERE b.flight_id = f.id AND b.seat_class = 'economy') AS ne,
         (SELECT count(*) FROM booking b WHERE b.flight_id = f.id AND b.seat_class = 'business') AS nb,
         (SELECT count(*) FROM booking b WHERE b.flight_id = f.id AND b.seat_class = 'first') AS nf,
         EXISTS (SELECT 1 FROM departure d WHERE d.flight_id = f.id) AS departed
  FROM flight f LEFT JOIN plane p ON p.tail_number = f.plane),
e AS (
  SELECT *, CASE WHEN bookings = 0 THEN 'no_bookings' WHEN waiting = 0 THEN 'none_overbooked'
                 WHEN departed THEN 'departed' WHEN ce - ne >= waiting THEN 'room_in_economy'
                 ELSE 'process' END AS verdict
  FROM s),
q AS (
  SELECT b.id AS booking_id, b.flight_id,
         row_number() OVER (PARTITION BY b.flight_id ORDER BY b.datetime, b.id) AS p
  FROM booking b WHERE b.seat_class = 'economy' AND b.row IS NULL AND b.letter IS NULL),
u AS (
  SELECT q.booking_id, q.flight_id, q.p, e.nb, e.nf, e.cf,
         greatest(0, e.cbz - e.nb) AS fb, greatest(0, e.cf - e.nf) AS ff
  FROM q JOIN e ON e.flight_id = q.flight_id WHERE e.verdict = 'process'),
dec AS (
  SELECT booking_id, flight_id,
         CASE WHEN p <= fb + ff THEN 'upgraded' ELSE 'removed' END AS action,
         CASE WHEN p <= fb THEN 'business' WHEN p <= fb + ff THEN 'first' END AS seat_class,
         CAST(CASE WHEN p <= fb THEN 1 + (cf + 5) // 6 + (nb + p - 1) // 6
                   WHEN p <= fb + ff THEN 1 + (nf + p - fb - 1) // 6 END AS INTEGER) AS row,
         CASE WHEN p <= fb THEN substr('ABCDEF', CAST((nb + p - 1) % 6 AS INTEGER) + 1, 1)
              WHEN p <= fb + ff THEN substr('ABCDEF', CAST((nf + p - fb - 1) % 6 AS INTEGER) + 1, 1)
              END AS letter
  FROM u)
SELECT b.id, b.pass_id, b.flight_id, b.datetime, b.price,
       coalesce(dec.seat_class, b.seat_class) AS seat_class,
       CASE WHEN dec.action = 'upgraded' THEN dec.row ELSE b.row END AS row,
       CASE WHEN dec.action = 'upgraded' THEN dec.letter ELSE b.letter END AS letter
FROM booking b LEFT JOIN dec ON dec.booking_id = b.id
WHERE dec.action IS NULL OR dec.action <> 'removed'
