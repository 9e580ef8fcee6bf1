"""Writers: report tables, versioned current tables and spreadsheet exports."""
