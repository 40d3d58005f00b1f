"""Column expressions for the rules the feeds follow: amounts, numbers, dates, balances, cells."""
