WITH offers AS (
    SELECT
        [product_category, model_name, platform, condition] AS listing,
        platform, date, sale_event,
        (min(current_price_usd)::DECIMAL(38, 2) * 100)::HUGEINT AS cents
    FROM price_history
    WHERE COLUMNS('date|category|model|platform|condition|event') IS NOT NULL
        AND current_price_usd > 0
    GROUP BY ALL
), compared AS (
    SELECT offer.*, CASE WHEN offer.date - ordinary.date <= 30 THEN ordinary.cents END AS before
    FROM offers AS offer
    ASOF LEFT JOIN (FROM offers WHERE sale_event = 'None') AS ordinary
        ON offer.listing = ordinary.listing AND offer.date > ordinary.date
    WHERE offer.sale_event <> 'None'
)
SELECT
    platform,
    sale_event,
    count(*) AS event_offers,
    count(before) AS matched_offers,
    count(*) FILTER (cents >= before) AS not_cheaper_offers,
    (sum(cents - before) * 100000 // sum(before) * 0.001)::DECIMAL(18, 2) AS price_change_pct
FROM compared
GROUP BY ALL
