"""External I/O: input files, warehouse tables and the weather API."""
