"""DataFrame transformations for linkage reports and analyses of priced sales."""
