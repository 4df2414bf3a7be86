"""Analytics queries for prices, discounts, product lifecycle, sale events and stock availability."""
