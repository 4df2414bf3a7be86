"""Statistical models of price erosion, event lift, discounts and stock-outs."""
