"""DataFrame transformations: the steps between pipeline layers and reusable building blocks."""
