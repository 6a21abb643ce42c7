"""Delivery to external systems: bulk indexing through a transport, foreach writers."""
