"""The job-board warehouse: model builders, loads, reports and analytics."""
