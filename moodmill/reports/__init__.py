"""Report tables for the dashboard, support staff and operators."""
