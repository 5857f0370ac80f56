"""DataFrame-to-DataFrame operators of the returns pipeline."""
