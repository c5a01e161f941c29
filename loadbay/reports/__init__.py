"""Reports built as DataFrame transformations of curated tables, history or upload manifests."""
