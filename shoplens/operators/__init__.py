"""DataFrame operators: dimensions, sessions, counters, marts, reports and checks."""
