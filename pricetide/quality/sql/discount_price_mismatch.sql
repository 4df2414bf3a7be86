WITH checked AS (
    SELECT
        product_category,
        platform,
        launch_price_usd::DECIMAL(38, 2) AS launch,
        (launch - current_price_usd) * 100 < (discount_pct - 1) * launch AS overstated,
        (launch - current_price_usd) * 100 > (discount_pct + 1) * launch AS understated
    FROM price_history
    WHERE launch_price_usd > 0 AND current_price_usd IS NOT NULL AND discount_pct IS NOT NULL
)
SELECT
    product_category,
    platform,
    count(*) AS checked_rows,
    count(*) FILTER (overstated OR understated) AS mismatch_rows,
    count(*) FILTER (overstated) AS overstated_rows,
    (mismatch_rows * 100000 // checked_rows * 0.001)::DECIMAL(10, 2) AS mismatch_pct
FROM checked
GROUP BY product_category, platform
