"""DataFrame transformations: audits, dimensions, history and reports."""
