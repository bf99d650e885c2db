"""DataFrame -> DataFrame operators: conforming, marts, churn, reports, quality."""
