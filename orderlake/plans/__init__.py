"""Business jobs built from the operators: staging, quality, warehouse, marts, views, reports."""
