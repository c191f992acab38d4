"""Storage access for the landing zone, lakehouse tables and scratch space."""
