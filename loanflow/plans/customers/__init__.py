"""Cross-source customer analytics: activity, identity resolution and campaign effectiveness."""
