"""Order picking: queue ERP orders and build pick lists, waves and routes."""
