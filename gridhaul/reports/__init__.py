"""Reports and audits over a network snapshot."""
