"""DataFrame transforms: attribution, campaigns, traffic, spend, funnel, revenue and quality."""
