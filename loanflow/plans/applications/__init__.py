"""The CSV feed of loan applications: cleaned layer, marts, quality checks and corrections."""
