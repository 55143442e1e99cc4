"""The department-by-month panel, its labels, its trend features and their audits."""
