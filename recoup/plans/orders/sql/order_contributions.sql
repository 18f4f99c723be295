-- What each decided order adds to the acceptance measures, once per target row of its band.
SELECT
    CAST(year(orderdate) AS INTEGER) AS orderyr, CAST(month(orderdate) AS INTEGER) AS ordermon,
    outcome.*, r_dom_target, r_intl_target, f_dom_target, f_intl_target,
    if(is_shipped, amount, 0) AS shipped_value, if(is_suspected, amount, 0) AS suspected_value,
    if(segment = 'r_dom', amount, 0) AS r_dom_amt, if(segment = 'r_intl', amount, 0) AS r_intl_amt,
    if(segment = 'f_dom', amount, 0) AS f_dom_amt, if(segment = 'f_intl', amount, 0) AS f_intl_amt
FROM ${labelled_outcomes} AS outcome
JOIN lookups AS target
    ON target.kind = 'target' AND target.code = 'CB' AND target.pfraudrange = outcome.pfraudrange
