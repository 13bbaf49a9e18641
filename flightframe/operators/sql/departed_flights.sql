SELECT f.id AS flight_id, min(d.datetime) AS departed_at
FROM flight f JOIN departure d ON d.flight_id = f.id
GROUP BY f.id
