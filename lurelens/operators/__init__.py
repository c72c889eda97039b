"""DataFrame transformations: the building blocks of every job."""
