WITH r AS (
  SELECT f.outbound, f.inbound, count(*) AS bookings
  FROM booking b JOIN flight f ON f.id = b.flight_id GROUP BY f.outbound, f.inbound),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY bookings DESC, outbound, inbound) AS INTEGER) AS rank,
                  outbound, inbound, bookings FROM r)
SELECT * FROM ranked WHERE rank <= 20
