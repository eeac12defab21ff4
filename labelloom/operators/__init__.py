"""DataFrame-to-DataFrame operators. They do not handle paths or write outputs."""
