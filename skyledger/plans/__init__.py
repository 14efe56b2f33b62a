"""Jobs that load and maintain the warehouse: bronze, silver, gold, audit and maintenance."""
