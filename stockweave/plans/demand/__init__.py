"""Order line sync jobs and demand reports."""
