"""Reading sources and writing warehouse and relational tables."""
