"""End-to-end read and write plans, composed from operators and sources according to options."""
