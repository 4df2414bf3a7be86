SELECT
    date, product_category, model_name, platform, condition, sale_event, stock_status,
    launch_price_usd, launch_price_inr, current_price_usd, current_price_inr,
    discount_pct, rating, reviews_count
FROM price_raw
