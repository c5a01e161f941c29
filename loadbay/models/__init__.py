"""Models trained on the curated tables. Those with a `cutoff` train only on data before it."""
