-- Gateway and payment method by card brand, with the gateway type and the wallet on top.
WITH cards AS (
    SELECT
        *, lower(trim(cctype, ' ')) AS card,
        ' ' || regexp_replace(lower(cctype), '[^\p{L}\p{N}]', ' ', 'g') AS words
    FROM order_headers
),
branded AS (
    SELECT
        *,
        CASE
            WHEN card ^@ 'm' THEN 'Master Card'
            WHEN card ^@ 'v' THEN 'Visa'
            WHEN contains(words, ' am') AND card NOT IN ('amazon', 'amzn') THEN 'Amex'
            WHEN card ^@ 'dis' THEN 'Discover'
            WHEN card ^@ 'pay' THEN 'PayPal'
            WHEN contains(words, ' alipay') THEN 'Alipay'
            WHEN card ^@ 'afterpay' THEN 'Afterpay'
            WHEN card ^@ 'klarna' THEN 'Klarna'
            WHEN card IN ('', 'unknown') THEN 'Unknown'
            ELSE 'Others'
        END AS brand
    FROM cards
)
SELECT
    transactionid,
    CASE paymentgatewaytype
        WHEN 'GIP' THEN 'REACH'
        WHEN 'FACEBOOK' THEN 'Facebook'
        WHEN 'CITCON' THEN 'Citcon'
        ELSE if(brand IN ('Master Card', 'Visa', 'Amex'), 'Authorize', brand)
    END AS gateway,
    if('applepay' IN (card, lower(trim(paymenttokenservice, ' '))), 'ApplePay', brand) AS payment
FROM branded
