"""DataFrame transformations for dashboard panels and reports."""
