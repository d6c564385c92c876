"""Tests for the loanflow library."""
