"""End-to-end plans: the reports and their publishing."""
