"""Models and checks as DataFrame functions: staging, orders, customers, products,
sales reports, data-quality rules and audits. Each ``*_sql`` module beside them
states the same results in plain SQL for the tests."""
