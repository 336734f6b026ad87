"""Reports on the request table, implemented as DataFrame transformations."""
