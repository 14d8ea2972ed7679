"""Views, SQL functions and dashboard tables over the warehouse."""
