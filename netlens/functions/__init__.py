"""Column-level building blocks: text canonicalisation and zone-less time math."""
