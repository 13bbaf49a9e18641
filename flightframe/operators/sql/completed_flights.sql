SELECT f.* FROM flight f WHERE EXISTS (SELECT 1 FROM arrival a WHERE a.flight_id = f.id)
