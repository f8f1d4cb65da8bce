"""DataFrame -> DataFrame operators over log tables."""
