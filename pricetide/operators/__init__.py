"""DataFrame transformations that turn observations into dimensions and facts."""
