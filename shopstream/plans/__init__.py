"""Jobs that load, rebuild and check the warehouse."""
