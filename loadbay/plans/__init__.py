"""Jobs that modify a lake: the admission gate, loads, dispatch and end-to-end ingestion."""
