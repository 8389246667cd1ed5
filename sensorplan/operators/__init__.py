"""DataFrame-to-DataFrame operators over the potential table and the catalog."""
