SELECT f.outbound, f.inbound, strftime(f.s_dep, '%Y-%m') AS month,
       count(*) AS flights,
       sum(p.capacity_economy + p.capacity_business + p.capacity_first) AS seats,
       sum((SELECT count(*) FROM booking b WHERE b.flight_id = f.id)) AS bookings,
       CASE WHEN sum(p.capacity_economy + p.capacity_business + p.capacity_first) = 0 THEN NULL
            ELSE sum((SELECT count(*) FROM booking b WHERE b.flight_id = f.id))
                 / sum(p.capacity_economy + p.capacity_business + p.capacity_first) END
           AS load_factor
FROM flight f JOIN plane p ON p.tail_number = f.plane
GROUP BY f.outbound, f.inbound, strftime(f.s_dep, '%Y-%m')
