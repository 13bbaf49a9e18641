SELECT f.id AS flight_id, o.country AS takeoff, i.country AS landing, o.country = i.country AS domestic
FROM flight f
JOIN airport o ON o.code = f.outbound
JOIN airport i ON i.code = f.inbound
WHERE f.id IN (SELECT flight_id FROM arrival)
