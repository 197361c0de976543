"""DataFrame operators over the log, the commit store and the broker polls."""
