"""DataFrame-to-DataFrame operators: sums, key matching, rankings and more."""
