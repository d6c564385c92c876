"""Publishing, flattening, marts and audits for the topic of nested JSON application messages."""
