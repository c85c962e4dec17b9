"""Data quality reports on rejected, missing, late, corrected and imputed data, and the causes."""
