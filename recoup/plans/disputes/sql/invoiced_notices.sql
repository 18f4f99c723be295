-- Notices that name an invoice, with that invoice folded.
SELECT *, lower(trim(invoice, ' ')) AS sale FROM chargebacks WHERE sale <> ''
