-- Fraud disputes on approved orders that are neither dropped nor marked as covered.
SELECT id, invoice, casenum, status, reasoncode, receivedate, currency, source_amount, amount_usd
FROM ${priced_chargebacks}
WHERE id IN (SELECT id FROM ${chargeback_exposure} WHERE approved = 'Yes')
    AND regexp_matches(reasoncode, '(?s)^[Rr].[Ff]')
    AND cbcovered IS DISTINCT FROM 'Yes'
    AND status IS DISTINCT FROM 'Dropped'
