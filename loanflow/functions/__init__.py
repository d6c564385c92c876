"""Column expressions that tolerate invalid values and are independent of the session time zone."""
