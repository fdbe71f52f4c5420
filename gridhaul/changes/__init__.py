"""Bulk changes: validate a batch of requests as if they ran sequentially, then apply them."""
