-- Breadth-first search from the shipping streets of fraud orders.
WITH RECURSIVE links AS ${street_links},
reached (street, hops, nearest_source) USING KEY (street) AS (
    SELECT DISTINCT ship_to, 0, ship_to FROM ${orders_with_fraud}
    WHERE fraud AND ship_to IS NOT NULL
    UNION ALL
    SELECT links.neighbour, min(reached.hops) + 1, min(reached.nearest_source)
    FROM reached
    JOIN links ON links.street = reached.street
    ANTI JOIN recurring.reached AS seen ON seen.street = links.neighbour
    GROUP BY links.neighbour
)
SELECT * FROM reached
