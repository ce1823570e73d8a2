"""Storage: landing zone, warehouse tables, catalog files, stages."""
