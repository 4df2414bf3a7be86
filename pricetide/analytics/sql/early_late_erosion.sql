WITH phases AS (
    SELECT
        CASE WHEN product_age_month <= 6 THEN discount_pct END AS early_discount,
        CASE WHEN product_age_month >= 25 THEN discount_pct END AS late_discount,
        CASE WHEN product_age_month <= 12 THEN current_price_usd END AS early_price,
        CASE WHEN product_age_month >= 37 THEN current_price_usd END AS late_price
    FROM fact_price_snapshot
    WHERE product_age_month >= 0
), totals AS (
    SELECT (sum(COLUMNS(*)) * 1000)::HUGEINT AS "\0", count(COLUMNS(*)) AS "\0_n" FROM phases
), changes AS (
    SELECT
        *,
        late_discount * early_discount_n - early_discount * late_discount_n AS discount_change,
        late_price * early_price_n - early_price * late_price_n AS price_change
    FROM totals
), thousandths AS (
    SELECT
        early_discount // early_discount_n AS early_discount_pct,
        late_discount // late_discount_n AS late_discount_pct,
        discount_change // (early_discount_n * late_discount_n) AS discount_change_pp,
        discount_change * 100000 // nullif(early_discount * late_discount_n, 0)
            AS discount_change_pct,
        early_price // early_price_n AS early_price_usd,
        late_price // late_price_n AS late_price_usd,
        price_change // (early_price_n * late_price_n) AS price_change_usd,
        price_change * 100000 // nullif(early_price * late_price_n, 0) AS price_change_pct
    FROM changes
)
SELECT (COLUMNS(*) * 0.001)::DECIMAL(18, 2) AS "\0" FROM thousandths
