-- Shipped, dated orders that name an invoice, with that invoice folded.
SELECT *, lower(trim(invoice, ' ')) AS sale
FROM order_reviews
WHERE sale <> '' AND cancelcategory = 'Shipped' AND orderdate IS NOT NULL
