"""Regional sales reporting over the ``weekly_sales`` table."""
