-- Current chargebacks with their amount as notified and in dollars at the last known rate.
SELECT notice.* EXCLUDE (amount, converted), priced.amount AS source_amount, rate, amount_usd
FROM ${latest_chargebacks} AS notice
JOIN ${chargeback_fx_asof} AS priced USING (id)
