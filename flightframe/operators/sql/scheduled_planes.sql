SELECT p.airline, p.tail_number FROM plane p
WHERE p.tail_number IN (SELECT plane FROM flight WHERE plane IS NOT NULL)
