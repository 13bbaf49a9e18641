SELECT p.id AS pass_id,
       p.firstname || ' ' || p.surname AS name,
       (SELECT count(DISTINCT f.airline)
          FROM booking b JOIN flight f ON f.id = b.flight_id
         WHERE b.pass_id = p.id
           AND EXISTS (SELECT 1 FROM arrival a WHERE a.flight_id = f.id)) AS airlines
FROM passenger p
