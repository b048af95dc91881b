"""DataFrame transformations, and fitted state whose size is bounded by the configuration."""
