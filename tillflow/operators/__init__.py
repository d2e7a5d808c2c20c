"""DataFrame -> DataFrame operators over messages, stored rows and commits."""
