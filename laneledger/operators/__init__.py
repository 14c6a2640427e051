"""DataFrame-in, DataFrame-out transformations. None of them publishes output."""
