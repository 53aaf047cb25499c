"""MLlib models trained on the tables, for tasks where rule-based logic performs poorly."""
