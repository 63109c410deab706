"""DataFrame transformations over many markets at once."""
