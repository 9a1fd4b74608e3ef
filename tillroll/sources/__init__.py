"""Reading typed tables and raw landed files; writing totals and reports."""
