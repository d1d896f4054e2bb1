"""DataFrame operators: cleaning, sales lines, marts, reports and analytics."""
