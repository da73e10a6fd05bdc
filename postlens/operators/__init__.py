"""DataFrame-to-DataFrame operators. Each processes any number of datasets at once."""
