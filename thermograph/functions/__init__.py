"""Column builders: the thermal, health and validation rules as native expressions."""
