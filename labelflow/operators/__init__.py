"""DataFrame operators ``f(df, ...) -> DataFrame``: numbering, profiles, labels,
splits, text, features, vectors, images and metrics."""
