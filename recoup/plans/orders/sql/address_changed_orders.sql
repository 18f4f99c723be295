-- Orders since 2019 with an edit of a shipping-address field.
SELECT DISTINCT objectid AS transactionid
FROM ${address_edits} AS edit
SEMI JOIN shipments ON transactionid = edit.objectid AND orderdate >= DATE '2019-01-01'
