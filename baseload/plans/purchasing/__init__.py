"""Purchase planning from recommendations: savings, pooling, cost allocation and budgets."""
