"""Column expressions shared by the operators: dates, ids, money, HTML and id numbering."""
