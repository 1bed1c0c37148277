"""The layers of the lakehouse: feed, Bronze, Silver, Gold, staging views and marts."""
