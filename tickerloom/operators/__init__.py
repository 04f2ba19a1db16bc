"""DataFrame transformations that are independent of paths and job parameters."""
