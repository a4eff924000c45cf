"""DataFrame-to-DataFrame steps: silver views, pricing, reports, merges, quality, sketches."""
