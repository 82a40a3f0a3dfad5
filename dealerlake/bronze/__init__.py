"""Bronze layer: raw ERP data with audit columns for load time and source."""
