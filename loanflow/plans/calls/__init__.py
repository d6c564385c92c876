"""Jobs for the keyed campaign calls table: loading, copying, dashboard, audits and call activity."""
