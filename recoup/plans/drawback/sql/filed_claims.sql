-- The claim file as earlier pulls left it.
SELECT * EXCLUDE (book) FROM claim_history WHERE book = 'filed'
