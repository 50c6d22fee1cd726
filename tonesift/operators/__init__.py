"""DataFrame-to-DataFrame transforms that take their inputs as arguments and do not publish output."""
