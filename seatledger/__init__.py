"""Commerce and marketing analytics on Spark for a business that sells seats at scheduled classes."""
