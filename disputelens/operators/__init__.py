"""DataFrame-to-DataFrame operators of the dispute analytics."""
