"""Read exported tables and publish new versions of them."""
