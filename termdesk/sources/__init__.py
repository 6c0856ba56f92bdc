"""Reading tables with declared schemas, writing typed tables, and catalog names."""
