-- Each street takes the least name among its neighbours until nothing changes.
WITH RECURSIVE links AS ${street_links},
mentions AS (
    FROM (SELECT transactionid, unnest([ship_to, paid_from]) AS street FROM ${orders_with_fraud})
    WHERE street IS NOT NULL
),
named (street, ring) USING KEY (street) AS (
    SELECT DISTINCT street, street FROM mentions
    UNION ALL
    SELECT links.neighbour, min(named.ring)
    FROM named
    JOIN links ON links.street = named.street
    JOIN recurring.named AS present ON present.street = links.neighbour
    WHERE named.ring < present.ring
    GROUP BY links.neighbour
),
rings AS (
    SELECT
        ring, count(DISTINCT street) AS ring_streets, count(DISTINCT transactionid) AS ring_orders
    FROM named JOIN mentions USING (street)
    GROUP BY ring
)
SELECT street, ring, ring_streets, ring_orders FROM named JOIN rings USING (ring)
