WITH r AS (SELECT DISTINCT * FROM booking_requests),
kf AS (SELECT f.id AS flight_id, p.capacity_economy, p.capacity_business, p.capacity_first
       FROM flight f JOIN plane p ON p.tail_number = f.plane),
cb AS (SELECT flight_id, seat_class, count(*) AS booked FROM booking GROUP BY flight_id, seat_class),
c AS (
  SELECT r.*,
    CASE WHEN r.seat_class IS NULL OR r.seat_class NOT IN ('economy', 'business', 'first') THEN 'bad_class'
         WHEN kf.flight_id IS NULL THEN 'unknown_flight'
         WHEN pr.flight_id IS NULL THEN 'no_fare'
         WHEN ps.id IS NULL THEN 'unknown_passenger' END AS invalid,
    CASE r.seat_class WHEN 'economy' THEN kf.capacity_economy WHEN 'business' THEN kf.capacity_business
                      WHEN 'first' THEN kf.capacity_first END AS cap,
    kf.capacity_first AS cap_f, kf.capacity_business AS cap_b,
    CASE r.seat_class WHEN 'economy' THEN pr.economy WHEN 'business' THEN pr.business
                      WHEN 'first' THEN pr.first END AS fare,
    coalesce(cb.booked, 0) AS booked
  FROM r LEFT JOIN kf ON kf.flight_id = r.flight_id
  LEFT JOIN price pr ON pr.flight_id = r.flight_id
  LEFT JOIN passenger ps ON ps.id = r.pass_id
  LEFT JOIN cb ON cb.flight_id = r.flight_id AND cb.seat_class = r.seat_class),
v AS (SELECT *, booked + row_number() OVER (PARTITION BY flight_id, seat_class
                                            ORDER BY requested_at, request_id) - 1 AS k
      FROM c WHERE invalid IS NULL),
d AS (SELECT *, CASE WHEN k < cap THEN 'seated'
                     WHEN seat_class = 'economy' AND k < cap + 10 THEN 'overbooked'
                     ELSE 'full' END AS status FROM v),
acc AS (SELECT *, (SELECT coalesce(max(id), 0) FROM booking)
                  + row_number() OVER (ORDER BY requested_at, request_id) AS booking_id
        FROM d WHERE status IN ('seated', 'overbooked')),
decided AS (
  SELECT request_id, status, booking_id, pass_id, flight_id, requested_at AS datetime,
         CAST(fare AS INTEGER) AS price, seat_class,
         CASE WHEN status = 'seated' THEN CAST(CASE seat_class WHEN 'first' THEN 1 WHEN 'business' THEN 1 + (cap_f + 5) // 6 ELSE 1 + (cap_f + 5) // 6 + (cap_b + 5) // 6 END + k // 6  AS INTEGER) END AS row,
         CASE WHEN status = 'seated' THEN substr('ABCDEF', CAST(k % 6 AS INTEGER) + 1, 1) END AS letter
  FROM acc
  UNION ALL
  SELECT request_id, status, NULL, pass_id, flight_id, NULL, NULL, seat_class, NULL, NULL
  FROM d WHERE status = 'full'
  UNION ALL
  SELECT request_id, invalid, NULL, pass_id, flight_id, NULL, NULL, seat_class, NULL, NULL
  FROM c WHERE invalid IS NOT NULL)
SELECT id, pass_id, flight_id, datetime, price, seat_class, row, letter FROM booking
UNION ALL
SELECT booking_id, pass_id, flight_id, datetime, price, seat_class, row, letter FROM decided
WHERE status IN ('seated', 'overbooked')
