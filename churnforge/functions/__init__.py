"""Column expressions shared by the operators (null rules, safe ratios, features)."""
