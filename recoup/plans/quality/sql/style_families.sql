-- The transitive closure of "used on one line or for one product".
WITH RECURSIVE spellings AS (
    SELECT id, productcode, stylecode FROM po_lines
    UNION ALL
    SELECT id, productcode, unnest(factory_pos).stylecode FROM po_lines
),
uses AS (
    SELECT
        id, nullif(upper(trim(productcode, ' ')), '') AS product,
        upper(replace(stylecode, ' ', '')) AS style
    FROM spellings
    WHERE style <> ''
),
product_uses AS (SELECT DISTINCT product, style FROM uses),
links AS (
    SELECT one.style, other.style AS neighbour FROM uses AS one JOIN uses AS other USING (id)
    UNION
    SELECT one.style, other.style
    FROM product_uses AS one JOIN product_uses AS other USING (product)
),
kin (style, relative) AS (
    FROM links
    UNION
    SELECT kin.style, links.neighbour FROM kin JOIN links ON links.style = kin.relative
)
SELECT style AS stylecode, min(relative) AS family, count(*) AS family_size FROM kin GROUP BY style
