-- What became of each decided order.
SELECT
    transactionid, invoice, orderdate, site, payment, gateway, cancelcategory, amount, pfraudrange,
    region, extrastatus, shipped, returned, refunded, recalled, customershipped, fraudshipped,
    canceledbeforeshipment
FROM ${labelled_outcomes}
