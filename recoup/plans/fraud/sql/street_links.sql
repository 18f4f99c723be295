-- The pairs of streets that share an order, in both directions.
WITH pairs AS (SELECT ship_to, paid_from FROM ${orders_with_fraud} WHERE ship_to <> paid_from)
SELECT ship_to AS street, paid_from AS neighbour FROM pairs
UNION
SELECT paid_from, ship_to FROM pairs
