"""DataFrame to DataFrame transformations of messages, series, examples and models."""
