"""DataFrame transformations for analysing transactions and site events."""
