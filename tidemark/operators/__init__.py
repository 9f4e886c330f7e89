"""DataFrame operators: cleaning, quantiles, marts, reports, quality, API answers."""
