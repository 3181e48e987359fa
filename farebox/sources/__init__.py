"""Reading the ticketing tables and publishing job outputs."""
