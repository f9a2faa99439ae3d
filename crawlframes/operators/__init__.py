"""DataFrame-to-DataFrame operators over framed archive records."""
