"""DataFrame-to-DataFrame operators that turn token sequences into training examples."""
