"""DataFrame transformations that implement the market data logic."""
